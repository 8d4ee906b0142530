"""Tables kept up to date as later-entered events arrive, instead of rebuilt.

A table is a base and, beside it, the rows that later merges changed or added.  A merge appends to
these and leaves every file of the base as it is; readers combine both.  Now and then the
two are compacted into a new base.

* Visits: a day already present takes the maxima of its old and new values and keeps its id; a new
  day gets an id above every id used before.
* Condition eras: an era keeps the days on which its occurrences start.  So a merge needs the eras
  of the people and conditions concerned and the new occurrences, but no old ones.  A new occurrence
  can extend an era, start one, or bridge several, which then lie inside the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.operators import assign_ids, span_starts
from cdmbridge.plans import publish

VISIT_KEYS = ["person_id", "visit_start_date"]
VISIT_VALUES = ["provider_id", "care_site_id", "visit_source_value"]
VISIT_COLUMNS = ["visit_occurrence_id", *VISIT_KEYS, *VISIT_VALUES]
ERA_KEYS = ["person_id", "condition_concept_id"]
ERA_COLUMNS = [*ERA_KEYS, "condition_era_start_date", "condition_era_end_date", "condition_occurrence_count"]
_SLOTS = ("a", "b")


class GrowingTable:
    """A base and the rows merged since, in one of two places.  A new base is written to the other
    place, so readers find the old one until it is complete; a ledger says which is current."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out.rstrip("/")

    def current(self) -> str | None:
        ledger = publish.ledger_rows(self.spark, self.out)
        return ledger.orderBy(F.col("finished_at").desc()).first()["table_name"] if ledger is not None else None

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the new base, without later rows."""
        slot = next(s for s in _SLOTS if s != self.current())
        rows.limit(0).write.mode("overwrite").parquet(f"{self.out}/{slot}/later")
        rows.write.mode("overwrite").parquet(f"{self.out}/{slot}/base")
        publish.note(self.spark, self.out, "tables", slot)

    def add(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.out}/{self.current()}/later")

    def parts(self) -> tuple[DataFrame, DataFrame]:
        """The base and the later rows."""
        base = self.spark.read.parquet(f"{self.out}/{self.current()}/base")
        return base, self.spark.read.schema(base.schema).parquet(f"{self.out}/{self.current()}/later")


# -- visits ----------------------------------------------------------------------------------
def load_visits(days: DataFrame, out: str) -> None:
    """Write the first visit table from person-day maxima (``visits.day_maxima``)."""
    numbered = assign_ids(days, "person_id", ["visit_start_date"], id_col="visit_occurrence_id")
    GrowingTable(days.sparkSession, out).replace(numbered.select(*VISIT_COLUMNS))


def read_visits(spark: SparkSession, out: str) -> DataFrame:
    """The visits: of a day with later rows, these count, and among them the highest values."""
    base, later = GrowingTable(spark, out).parts()
    latest = later.groupBy(*VISIT_KEYS).agg(F.min("visit_occurrence_id").alias("visit_occurrence_id"),
                                            *[F.max(c).alias(c) for c in VISIT_VALUES])
    return base.join(latest, VISIT_KEYS, "left_anti").select(*VISIT_COLUMNS).unionByName(latest.select(*VISIT_COLUMNS))


def merge_visits(spark: SparkSession, out: str, new_days: DataFrame) -> None:
    """Upsert the person-day maxima of later-entered events.  Days whose values stay the same
    aren't written, so merging the same events again changes nothing."""
    new = new_days.select(*VISIT_KEYS, *VISIT_VALUES)
    visits = read_visits(spark, out)
    top = visits.agg(F.max("visit_occurrence_id")).first()[0] or 0
    old = visits.join(new.select(*VISIT_KEYS), VISIT_KEYS, "left_semi").select(
        *VISIT_KEYS, "visit_occurrence_id", *[F.col(c).alias(f"_old_{c}") for c in VISIT_VALUES])
    merged = new.join(old, VISIT_KEYS, "left").select(
        "visit_occurrence_id", *VISIT_KEYS, *[F.greatest(c, f"_old_{c}").alias(c) for c in VISIT_VALUES],
        *[F.col(f"_old_{c}") for c in VISIT_VALUES])
    same = F.lit(True)
    for c in VISIT_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    changed = merged.filter(F.col("visit_occurrence_id").isNull() | ~same).select(*VISIT_COLUMNS).checkpoint()
    fresh = assign_ids(changed.filter("visit_occurrence_id is null").drop("visit_occurrence_id"), "person_id",
                       ["visit_start_date"], id_col="visit_occurrence_id")
    fresh = fresh.withColumn("visit_occurrence_id", F.col("visit_occurrence_id") + top)
    GrowingTable(spark, out).add(changed.filter("visit_occurrence_id is not null").unionByName(fresh.select(*VISIT_COLUMNS)))


def compact_visits(spark: SparkSession, out: str) -> None:
    """Take the later rows into a new base."""
    GrowingTable(spark, out).replace(read_visits(spark, out))


# -- condition eras ------------------------------------------------------------------------------
def _spans(intervals: DataFrame, gap_days: int) -> DataFrame:
    """Eras with their start days, from intervals (keys, start, end, days)."""
    rows = intervals.filter(F.col("start").isNotNull() & F.col("person_id").isNotNull())
    starts = span_starts(rows, ERA_KEYS, "start", "end", gap_days).select(*ERA_KEYS, "start", "span_start", "_end")
    days = rows.groupBy(*ERA_KEYS, "start").agg(F.array_distinct(F.flatten(F.collect_set("days"))).alias("days"))
    return starts.join(days, [*ERA_KEYS, "start"]).groupBy(*ERA_KEYS, F.col("span_start").alias("start")).agg(
        F.max("_end").alias("end"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"))


def _occurrences(intervals: DataFrame) -> DataFrame:
    return intervals.select(*ERA_KEYS, "start", "end", F.array("start").alias("days"))


def load_condition_eras(intervals: DataFrame, out: str, gap_days: int = settings.ERA_GAP_DAYS) -> None:
    """Write the first era table from condition intervals (``eras.condition_intervals``)."""
    GrowingTable(intervals.sparkSession, out).replace(_spans(_occurrences(intervals), gap_days))


def _current_eras(spark: SparkSession, out: str) -> DataFrame:
    """All eras but those that lie inside another, which a merge has replaced."""
    base, later = GrowingTable(spark, out).parts()
    touched = later.select(*ERA_KEYS).distinct()
    rows = base.join(touched, ERA_KEYS, "left_semi").unionByName(later)
    order = Window.partitionBy(*ERA_KEYS).orderBy("start", F.desc("end"), F.desc(F.size("days")))
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    kept = rows.withColumn("_reached", reached).filter(F.col("_reached").isNull() | (F.col("_reached") < F.col("start")))
    return base.join(touched, ERA_KEYS, "left_anti").unionByName(kept.drop("_reached"))


def merge_condition_eras(spark: SparkSession, out: str, new: DataFrame, gap_days: int = settings.ERA_GAP_DAYS) -> None:
    """Merge the intervals ``new`` of later-entered occurrences into the era table.  Eras that they
    don't change aren't written, so merging the same occurrences again changes nothing."""
    new = _occurrences(new)
    old = _current_eras(spark, out).join(new.select(*ERA_KEYS), ERA_KEYS, "left_semi").checkpoint()
    spans = _spans(old.unionByName(new), gap_days)
    changed = spans.join(old, [*ERA_KEYS, "start", "end", "days"], "left_anti")
    GrowingTable(spark, out).add(changed)


def read_condition_eras(spark: SparkSession, out: str) -> DataFrame:
    return _current_eras(spark, out).select(
        *ERA_KEYS, F.col("start").alias("condition_era_start_date"), F.col("end").alias("condition_era_end_date"),
        F.size("days").cast("bigint").alias("condition_occurrence_count"))


def compact_condition_eras(spark: SparkSession, out: str) -> None:
    """Take the later rows into a new base."""
    GrowingTable(spark, out).replace(_current_eras(spark, out))
