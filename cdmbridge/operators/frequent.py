"""The most frequent value per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key with its most frequent non-NULL ``value``; ties go to the
    smallest value.  Keys with only NULL values give no row.

    Counting by (key, value) first is a partial aggregation, so a key with many rows
    costs no more than its number of distinct values.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    best = F.min_by(F.col(value), F.struct(-F.col("_count"), F.col(value)))
    return counted.groupBy(*keys).agg(best.alias(value))
