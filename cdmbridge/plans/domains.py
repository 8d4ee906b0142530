"""Routing of stem rows to the seven clinical tables by domain.

Each table keeps the stem's id, so ids are unique across all seven.  Rows of other
domains reach no table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.functions import midnight, null


def _rows(stem: DataFrame, table: str) -> DataFrame:
    return stem.filter(F.col("domain_id").isin(*settings.ROUTED_DOMAINS[table]))


def condition_occurrence(stem: DataFrame) -> DataFrame:
    return _rows(stem, "condition_occurrence").select(
        F.col("id").alias("condition_occurrence_id"), "person_id",
        F.col("concept_id").alias("condition_concept_id"),
        F.col("start_date").alias("condition_start_date"),
        F.col("start_datetime").alias("condition_start_datetime"),
        F.col("end_date").alias("condition_end_date"), midnight("end_date").alias("condition_end_datetime"),
        F.col("type_concept_id").alias("condition_type_concept_id"),
        null("int").alias("condition_status_concept_id"), null("string").alias("condition_status_source_value"),
        null("string").alias("stop_reason"), "provider_id", "visit_occurrence_id",
        null("bigint").alias("visit_detail_id"),
        F.col("source_value").alias("condition_source_value"),
        F.col("source_concept_id").alias("condition_source_concept_id"),
    )


def device_exposure(stem: DataFrame) -> DataFrame:
    return _rows(stem, "device_exposure").select(
        F.col("id").alias("device_exposure_id"), "person_id", F.col("concept_id").alias("device_concept_id"),
        F.col("start_date").alias("device_exposure_start_date"),
        F.col("start_datetime").alias("device_exposure_start_datetime"),
        F.col("end_date").alias("device_exposure_end_date"),
        midnight("end_date").alias("device_exposure_end_datetime"),
        F.col("type_concept_id").alias("device_type_concept_id"),
        null("string").alias("unique_device_id"), null("decimal(28,8)").alias("quantity"),
        "provider_id", "visit_occurrence_id", null("bigint").alias("visit_detail_id"),
        F.col("source_value").alias("device_source_value"),
        F.col("source_concept_id").alias("device_source_concept_id"),
    )


def measurement(stem: DataFrame) -> DataFrame:
    return _rows(stem, "measurement").select(
        F.col("id").alias("measurement_id"), "person_id", F.col("concept_id").alias("measurement_concept_id"),
        F.col("start_date").alias("measurement_date"), F.col("start_datetime").alias("measurement_datetime"),
        null("string").alias("measurement_time"), F.col("type_concept_id").alias("measurement_type_concept_id"),
        "operator_concept_id", "value_as_number", "value_as_concept_id", "unit_concept_id",
        "range_low", "range_high", "provider_id", "visit_occurrence_id", null("bigint").alias("visit_detail_id"),
        F.col("source_value").alias("measurement_source_value"),
        F.col("source_concept_id").alias("measurement_source_concept_id"),
        "unit_source_value", "value_source_value",
    )


def drug_exposure(stem: DataFrame) -> DataFrame:
    return _rows(stem, "drug_exposure").select(
        F.col("id").alias("drug_exposure_id"), "person_id", F.col("concept_id").alias("drug_concept_id"),
        F.col("start_date").alias("drug_exposure_start_date"),
        F.col("start_datetime").alias("drug_exposure_start_datetime"),
        F.col("end_date").alias("drug_exposure_end_date"), midnight("end_date").alias("drug_exposure_end_datetime"),
        null("date").alias("verbatim_end_date"), F.col("type_concept_id").alias("drug_type_concept_id"),
        null("string").alias("stop_reason"), null("int").alias("refills"), null("decimal(28,8)").alias("quantity"),
        null("int").alias("days_supply"), "sig", null("int").alias("route_concept_id"),
        null("string").alias("lot_number"), "provider_id", "visit_occurrence_id",
        null("bigint").alias("visit_detail_id"), F.col("source_value").alias("drug_source_value"),
        F.col("source_concept_id").alias("drug_source_concept_id"), null("string").alias("route_source_value"),
        null("string").alias("dose_unit_source_value"),
    )


def procedure_occurrence(stem: DataFrame) -> DataFrame:
    return _rows(stem, "procedure_occurrence").select(
        F.col("id").alias("procedure_occurrence_id"), "person_id",
        F.col("concept_id").alias("procedure_concept_id"), F.col("start_date").alias("procedure_date"),
        F.col("start_datetime").alias("procedure_datetime"),
        F.col("type_concept_id").alias("procedure_type_concept_id"), null("int").alias("modifier_concept_id"),
        null("bigint").alias("quantity"), "provider_id", "visit_occurrence_id",
        null("bigint").alias("visit_detail_id"), F.col("source_value").alias("procedure_source_value"),
        F.col("source_concept_id").alias("procedure_source_concept_id"),
        null("string").alias("modifier_source_value"),
    )


def observation(stem: DataFrame) -> DataFrame:
    return _rows(stem, "observation").select(
        F.col("id").alias("observation_id"), "person_id", F.col("concept_id").alias("observation_concept_id"),
        F.col("start_date").alias("observation_date"), F.col("start_datetime").alias("observation_datetime"),
        F.col("type_concept_id").alias("observation_type_concept_id"), "value_as_number", "value_as_string",
        "value_as_concept_id", null("int").alias("qualifier_concept_id"), "unit_concept_id",
        "provider_id", "visit_occurrence_id", null("bigint").alias("visit_detail_id"),
        F.col("source_value").alias("observation_source_value"),
        F.col("source_concept_id").alias("observation_source_concept_id"), "unit_source_value",
        null("string").alias("qualifier_source_value"),
    )


def specimen(stem: DataFrame) -> DataFrame:
    return _rows(stem, "specimen").select(
        F.col("id").alias("specimen_id"), "person_id", F.col("concept_id").alias("specimen_concept_id"),
        F.col("type_concept_id").alias("specimen_type_concept_id"), F.col("start_date").alias("specimen_date"),
        F.col("start_datetime").alias("specimen_datetime"), null("decimal(28,8)").alias("quantity"),
        "unit_concept_id", null("int").alias("anatomic_site_concept_id"),
        null("int").alias("disease_status_concept_id"), null("string").alias("specimen_source_id"),
        F.col("source_value").alias("specimen_source_value"), "unit_source_value",
        null("string").alias("anatomic_site_source_value"), null("string").alias("disease_status_source_value"),
    )


ROUTES = {
    "condition_occurrence": condition_occurrence,
    "device_exposure": device_exposure,
    "measurement": measurement,
    "drug_exposure": drug_exposure,
    "procedure_occurrence": procedure_occurrence,
    "observation": observation,
    "specimen": specimen,
}
