"""What became of every row of the event feeds: converted, or lost and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbridge.plans import labs
from cdmbridge.plans.publish import write_table
from cdmbridge.sources import Sources

FEEDS = ("clinical", "therapy", "referral", "immunisation", "test")
DAY = ("patid", "eventdate")
CONVERTED = "converted"
#: In the order in which they are tested; the first that holds counts.
OUTCOMES = ("undated", "no_visit", "unknown_code", "undecoded", CONVERTED)


def _packed(feed: DataFrame, name: str) -> DataFrame:
    """A feed's rows as their day and one column with the rest, so that a row doesn't carry the
    columns of other feeds through the join to the visit days."""
    return feed.select(*DAY, F.struct(*[c for c in feed.columns if c not in DAY]).alias(name))


def outcomes(src: Sources, test_types: DataFrame) -> DataFrame:
    """Every row of the feeds with its ``feed`` and ``outcome``; columns that a feed lacks are NULL.

    The rows are classified by joins to distinct keys, so none is repeated or dropped.  The visit days
    come first from the rows whose consultation is known.
    """
    medical = src.medical.select("medcode").distinct().withColumn("_known", F.lit(True))
    product = src.product.select("prodcode").distinct().withColumn("_known", F.lit(True))
    others = src.other_event.join(medical, "medcode", "left")
    tests = labs.with_decodable(others.filter(F.col("feed") == "test"), test_types, src.lookup, "_decodable")
    feeds = [
        src.clinical.join(medical, "medcode", "left").withColumn("feed", F.lit("clinical")),
        src.therapy.join(product, "prodcode", "left").withColumn("feed", F.lit("therapy")),
        others.filter(F.col("feed").isin("referral", "immunisation")), tests,
    ]
    layout = {c: None for df in feeds for c in df.columns}
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [_packed(df, f"_feed{i}") for i, df in enumerate(feeds)])
    dated = [df.select("patid", "eventdate", "consid") for df in (src.clinical, src.therapy, src.other_event)]
    days = reduce(lambda a, b: a.unionByName(b), dated).filter(F.col("eventdate").isNotNull())
    days = days.join(src.consultation.select("consid").distinct(), "consid", "left_semi").select("patid", "eventdate").distinct()
    rows = rows.join(days.withColumn("_visit", F.lit(True)), ["patid", "eventdate"], "left")
    held = {c: [F.col(f"_feed{i}")[c] for i, df in enumerate(feeds) if c in df.columns] for c in layout if c not in DAY}
    rows = rows.select(*DAY, *[F.coalesce(*values).alias(c) for c, values in held.items()], "_visit")
    outcome = (F.when(F.col("eventdate").isNull(), "undated").when(F.col("_visit").isNull(), "no_visit")
               .when(F.col("_known").isNull(), "unknown_code")
               .when((F.col("feed") == "test") & ~F.coalesce("_decodable", F.lit(False)), "undecoded").otherwise(CONVERTED))
    return rows.withColumn("outcome", outcome).drop("_visit", "_known", "_decodable")


def conversion_losses(src: Sources, test_types: DataFrame, folder: str) -> DataFrame:
    """Rows and people of each feed by outcome.  The lost rows are written to the table ``lost_rows``
    in ``folder``, with all their columns."""
    rows = outcomes(src, test_types)
    lost = write_table(rows.filter(F.col("outcome") != CONVERTED), folder, "lost_rows", partition_by="outcome")
    kept = rows.filter(F.col("outcome") == CONVERTED)
    # One row per person first, so that a large feed isn't counted in one task.
    people = lost.select("feed", "outcome", "patid").unionByName(kept.select("feed", "outcome", "patid")).groupBy(
        "feed", "outcome", "patid").agg(F.count("*").alias("n"))
    found = people.groupBy("feed", "outcome").agg(F.sum("n").alias("row_count"), F.count("patid").alias("person_count"))
    listed = src.spark.createDataFrame([(f, o) for f in FEEDS for o in OUTCOMES if o != "undecoded" or f == "test"], "feed string, outcome string")
    return listed.join(found, ["feed", "outcome"], "left").fillna(0, ["row_count", "person_count"])
