"""Streams of clinical and therapy events kept as person-day visits and as
harmonised clinical rows.

No watermark is set: an event may arrive years after its date, and it must still
update its day.  The state is one row per person and day (visits) or per distinct
harmonised row (stem rows); on a cluster it belongs in the RocksDB state store.

Each micro-batch's output is written by ``foreachBatch`` into a folder named by the
batch id with ``mode("overwrite")``.  After a restart Spark replays at most the last
unfinished batch, with the same id, so its folder is rewritten, never appended to:
no row is lost or counted twice.  Readers combine the folders:

* visits: each batch holds the updated maxima of the days it touched; the maxima
  over all batches are the current maxima, because a maximum only grows;
* stem rows: each batch holds rows not seen before, so the folders together hold
  every distinct row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdmbridge import settings
from cdmbridge.plans import stem as stem_plan
from cdmbridge.plans import visits as visit_plan
from cdmbridge.plans.conversion import Conversion
from cdmbridge.sources.tables import SOURCE_SCHEMAS

def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A source table read as a stream of Parquet files, with its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _batches_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return write


def stream_visit_days(feeds: list[DataFrame], consultation: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Start the stream of person-day maxima of the streamed ``feeds``; returns the
    running query, which stops once the sources are drained."""
    days = visit_plan.day_maxima(feeds, consultation)
    return (days.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_batches_writer(out)).trigger(availableNow=True).start())


def read_visit_days(spark: SparkSession, out: str, also: DataFrame | None = None) -> DataFrame:
    """The current person-day maxima from the batches written so far, combined with
    the maxima of ``also`` (days of feeds read as tables) when given."""
    schema = "person_id bigint, visit_start_date date, provider_id bigint, care_site_id bigint, " \
             "visit_source_value string, batch int"
    updates = spark.read.schema(schema).parquet(out).drop("batch")
    if also is not None:
        updates = updates.unionByName(also)
    return updates.groupBy("person_id", "visit_start_date").agg(
        F.max("provider_id").alias("provider_id"), F.max("care_site_id").alias("care_site_id"),
        F.max("visit_source_value").alias("visit_source_value"))


def stream_stem_clinical_rows(clinical: DataFrame, read_map: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Start the stream of distinct harmonised clinical rows, before the visit id is
    attached: the code map is a static (broadcast) table, and repeats are dropped
    against the state of rows already emitted."""
    mapped = stem_plan.medical_events(clinical, read_map)
    rows = mapped.select(
        "patid", "eventdate", "staffid", "source_value", "source_concept_id", "concept_id", "domain_id",
    ).dropDuplicates()
    return (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(_batches_writer(out)).trigger(availableNow=True).start())


def read_stem_clinical(spark: SparkSession, rows_out: str, visits: DataFrame, type_concept_id: int) -> DataFrame:
    """Stem rows of the streamed clinical events whose day has a visit, with the
    visit's id.  They are distinct, as the streamed rows are and a day has one visit."""
    schema = ("patid bigint, eventdate date, staffid bigint, source_value string, source_concept_id int, "
              "concept_id int, domain_id string, batch int")
    rows = spark.read.schema(schema).parquet(rows_out).drop("batch")
    return stem_plan.stem_coded_events(rows, visits, type_concept_id)




# The stem columns a clinical event fills.
STREAMED_STEM_COLUMNS = ["domain_id", "person_id", "visit_occurrence_id", "provider_id", "start_datetime",
                         "concept_id", "source_value", "source_concept_id", "type_concept_id", "start_date",
                         "end_date"]


def visit_occurrence_from_streams(spark: SparkSession, clinical_dir: str, therapy_dir: str,
                                  consultation: DataFrame, base: str) -> DataFrame:
    """Drain the clinical and therapy landing folders into the person-day visits kept
    under ``base`` and return the visits as they stand.  Calling it again after more
    files land processes only the new files."""
    clinical = read_stream(spark, clinical_dir, "clinical")
    therapy = read_stream(spark, therapy_dir, "therapy")
    stream_visit_days([clinical, therapy], consultation, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return read_visit_days(spark, f"{base}/out")


def stem_clinical_from_stream(spark: SparkSession, clinical_dir: str, conv: Conversion, base: str) -> DataFrame:
    """Drain the clinical landing folder into distinct harmonised rows and visit days
    kept under ``base``; return the clinical stem rows as they stand.

    Visit ids are dense over all visits, so they are attached when the result is
    read: the streamed clinical days are combined with the therapy table's days,
    numbered, and joined to the rows.  An event whose day gets a visit only later
    appears once that visit exists."""
    clinical = read_stream(spark, clinical_dir, "clinical")
    stream_visit_days([clinical], conv.src.consultation, f"{base}/days", f"{base}/days_checkpoint").awaitTermination()
    stream_stem_clinical_rows(clinical, conv.read_map, f"{base}/rows", f"{base}/rows_checkpoint").awaitTermination()
    therapy_days = visit_plan.day_maxima([conv.src.therapy], conv.src.consultation)
    visits = visit_plan.visit_occurrence(read_visit_days(spark, f"{base}/days", also=therapy_days))
    return read_stem_clinical(spark, f"{base}/rows", visits, settings.TYPE_EHR_RECORD).select(
        *STREAMED_STEM_COLUMNS)
