"""Condition and drug eras: occurrences merged into continuous spans, 30-day gap.

Occurrences are collapsed to one row per (key, start) before the window that finds
the spans, so the work per key is bounded by its number of distinct days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.operators import assign_ids, merge_intervals, span_starts


def condition_intervals(condition_occurrence: DataFrame) -> DataFrame:
    """(person, concept, start, end) of conditions with a concept; a missing end is
    start + 1 day."""
    start = F.col("condition_start_date")
    return condition_occurrence.filter(F.col("condition_concept_id").isNotNull()).select(
        "person_id", "condition_concept_id", start.alias("start"),
        F.coalesce(F.col("condition_end_date"), F.date_add(start, 1)).alias("end"),
    )


def condition_spans(intervals: DataFrame, gap_days: int = settings.ERA_GAP_DAYS) -> DataFrame:
    spans = merge_intervals(intervals, ["person_id", "condition_concept_id"], "start", "end", gap_days)
    return spans.select(
        "person_id", "condition_concept_id",
        F.col("span_start").alias("condition_era_start_date"),
        F.col("span_end").alias("condition_era_end_date"),
        F.col("day_count").alias("condition_occurrence_count"),
    )


def condition_era(condition_occurrence: DataFrame) -> DataFrame:
    """Eras per person and condition; the count is of distinct start dates."""
    eras = condition_spans(condition_intervals(condition_occurrence))
    return assign_ids(eras, "person_id", ["condition_concept_id", "condition_era_start_date"],
                      id_col="condition_era_id")


def drug_spans(rolled: DataFrame, gap_days: int = settings.ERA_GAP_DAYS) -> DataFrame:
    """One row per era and drug type: the type's earliest start and distinct start
    count in the era, and the era's end over all types."""
    keys = ["person_id", "ingredient_concept_id"]
    rows = rolled.select(*keys, "drug_type_concept_id", F.col("drug_exposure_start_date").alias("start"),
                         F.col("drug_exposure_end_date").alias("end")).filter(
        F.col("start").isNotNull() & F.col("person_id").isNotNull())
    days = span_starts(rows.select(*keys, "start", "end"), keys, "start", "end", gap_days)
    ends = days.groupBy(*keys, "span_start").agg(F.max("_end").alias("drug_era_end_date"))
    typed = rows.select(*keys, "drug_type_concept_id", "start").distinct().join(
        days.select(*keys, "start", "span_start"), [*keys, "start"])
    per_type = typed.groupBy(*keys, "span_start", "drug_type_concept_id").agg(
        F.min("start").alias("drug_era_start_date"), F.count(F.lit(1)).alias("drug_exposure_count"))
    return per_type.join(ends, [*keys, "span_start"]).select(
        "person_id", F.col("ingredient_concept_id").alias("drug_concept_id"), "drug_era_start_date",
        "drug_era_end_date", F.col("drug_exposure_count").cast("bigint"), "drug_type_concept_id",
        F.lit(gap_days).alias("gap_days"),
    )


def drug_era(rolled: DataFrame) -> DataFrame:
    """Drug eras per person and ingredient, one row per era and drug type."""
    eras = drug_spans(rolled)
    numbered = assign_ids(eras, "person_id", ["drug_concept_id", "drug_era_start_date"],
                          id_col="drug_era_id")
    return numbered.select("drug_era_id", "person_id", "drug_concept_id", "drug_era_start_date",
                           "drug_era_end_date", "drug_exposure_count", "gap_days")
