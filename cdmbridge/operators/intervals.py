"""Merging dated intervals into spans.

An interval joins the open span of its key when its start is at most ``gap_days``
after the latest end seen so far; otherwise it opens a new span.  Rows are first
collapsed to one per (key, start), which bounds the rows of any key by its number of
distinct days before the window runs, however many rows one key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def span_starts(df: DataFrame, keys: list[str], start: str, end: str, gap_days: int = 30) -> DataFrame:
    """Per (keys, start): the latest end of that day, ``_rows`` and ``span_start``.

    ``df`` holds one row per interval; NULL keys and starts must be removed first.
    Ends before their start are raised to the start.  ``span_start`` is the earliest
    start of the span the day belongs to, so it identifies the span within its key.
    """
    days = df.groupBy(*keys, start).agg(
        F.max(F.greatest(F.col(end), F.col(start))).alias("_end"),
        F.count(F.lit(1)).alias("_rows"),
    )
    w = Window.partitionBy(*keys).orderBy(start)
    latest_before = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = latest_before.isNull() | (F.col(start) > F.date_add(latest_before, gap_days))
    days = days.withColumn("_open", opens)
    return days.withColumn(
        "span_start",
        F.max(F.when(F.col("_open"), F.col(start))).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    ).drop("_open")


def merge_intervals(
    df: DataFrame, keys: list[str], start: str, end: str, gap_days: int = 30
) -> DataFrame:
    """One row per span: keys, ``span_start``, ``span_end``, ``interval_count``, ``day_count``.

    ``interval_count`` counts input rows (repeats included) and ``day_count`` distinct
    start dates.  Rows with a NULL key or start are dropped.
    """
    kept = df.filter(F.col(start).isNotNull())
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    days = span_starts(kept.select(*keys, start, end), keys, start, end, gap_days)
    return days.groupBy(*keys, "span_start").agg(
        F.max("_end").alias("span_end"),
        F.sum("_rows").cast("bigint").alias("interval_count"),
        F.count(F.lit(1)).cast("bigint").alias("day_count"),
    )
