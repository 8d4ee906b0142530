"""cdmbridge: convert a raw primary-care extract into the OMOP Common Data Model on Spark.

The package is a set of DataFrame-in, DataFrame-out functions:

* ``sources``   -- declared schemas of the raw extract and readers for them.
* ``functions`` -- small column expressions shared by the jobs.
* ``operators`` -- generic relational building blocks (dense ids, interval merging,
  transitive closure, most frequent value) that know nothing about clinical data.
* ``plans``     -- the conversion itself: vocabulary maps, people, visits, decoded
  records, the event stem, routed fact tables, eras, quality reports and publishing.
* ``streaming`` -- Structured Streaming versions of the visit and clinical-event jobs.
* ``jobs``      -- one function per named job, taking ``(spark, source_folder)``.
"""

__version__ = "0.1.0"
