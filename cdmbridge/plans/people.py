"""People and places: location, care_site, provider, person, death, observation_period,
and the release records cdm_source and cohort_definition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.functions import as_text, midnight, null, practice_of
from cdmbridge.operators import assign_ids


def location(practice: DataFrame) -> DataFrame:
    """One row per distinct non-NULL region code of the practices, with its name."""
    names = F.create_map(*[x for code, name in settings.REGION_NAMES.items() for x in (F.lit(code), F.lit(name))])
    regions = practice.select(F.col("region").cast("bigint").alias("location_id")).filter(
        F.col("location_id").isNotNull()).distinct()
    name = F.coalesce(F.try_element_at(names, F.col("location_id").cast("int")), F.lit(settings.REGION_UNKNOWN))
    return regions.select("location_id", name.alias("location_source_value"))


def care_site(practice: DataFrame) -> DataFrame:
    """One row per practice; its region is the location and every site is a practice."""
    return practice.select(
        F.col("pracid").cast("bigint").alias("care_site_id"),
        F.lit(settings.PLACE_OF_SERVICE_PRACTICE).alias("place_of_service_concept_id"),
        F.col("region").cast("bigint").alias("location_id"),
        as_text("pracid").alias("care_site_source_value"),
    )


def _gender_ok(patient: DataFrame) -> DataFrame:
    return patient.filter(
        (F.col("accept") == 1) & F.col("gender").isin(1, 2) & (F.col("yob") > 1875)
    )


def eligible_patients(patient: DataFrame) -> DataFrame:
    """Patients of research quality: accepted, male or female, born after 1875, and not
    dead before their current registration.  A NULL in a tested column fails."""
    return _gender_ok(patient).filter(
        F.col("deathdate").isNull() | (F.col("deathdate") >= F.col("crd"))
    )


def person(patient: DataFrame) -> DataFrame:
    """The person table: one row per eligible patient."""
    gender = F.when(F.col("gender") == 1, F.lit(settings.GENDER_MALE)).otherwise(F.lit(settings.GENDER_FEMALE))
    return eligible_patients(patient).select(
        F.col("patid").alias("person_id"),
        gender.alias("gender_concept_id"),
        F.col("yob").alias("year_of_birth"),
        F.col("mob").alias("month_of_birth"),
        null("int").alias("day_of_birth"),
        null("timestamp_ntz").alias("birth_datetime"),
        F.lit(0).alias("race_concept_id"),
        F.lit(0).alias("ethnicity_concept_id"),
        null("bigint").alias("location_id"),
        null("bigint").alias("provider_id"),
        practice_of("patid").alias("care_site_id"),
        as_text("patid").alias("person_source_value"),
        as_text("gender").alias("gender_source_value"),
        F.lit(0).alias("gender_source_concept_id"),
        null("string").alias("race_source_value"),
        F.lit(0).alias("race_source_concept_id"),
        null("string").alias("ethnicity_source_value"),
        F.lit(0).alias("ethnicity_source_concept_id"),
    )


def death(patient: DataFrame) -> DataFrame:
    """Deaths: a death date on or after current registration, or a transfer out for
    death (reason '1' or 'death', compared as text).  Such a row may exist for a
    patient the person table rejects."""
    died = (F.col("deathdate").isNotNull() & (F.col("deathdate") >= F.col("crd"))) | (
        F.col("tod").isNotNull() & F.col("toreason").cast("string").isin("1", "death")
    )
    return _gender_ok(patient).filter(died).select(
        F.col("patid").alias("person_id"),
        F.coalesce("deathdate", "tod").alias("death_date"),
        midnight("deathdate").alias("death_datetime"),
        F.lit(settings.TYPE_DEATH).alias("death_type_concept_id"),
        F.lit(0).alias("cause_concept_id"),
        F.lit("0").alias("cause_source_value"),
        F.lit(0).alias("cause_source_concept_id"),
    )


def observation_period(patient: DataFrame, practice: DataFrame) -> DataFrame:
    """One period per patient with a known practice, eligible or not.

    Start is the later of first registration and the practice's up-to-standard date;
    end the earliest of transfer out, last collection and current registration, NULLs
    ignored.  The end may precede the start.
    """
    prac = practice.select("pracid", "uts", "lcd")
    joined = patient.withColumn("_prac", practice_of("patid")).join(
        prac, F.col("_prac") == F.col("pracid"))
    periods = joined.select(
        F.col("patid").alias("person_id"),
        F.greatest("frd", "uts").alias("observation_period_start_date"),
        F.least("tod", "lcd", "crd").alias("observation_period_end_date"),
        F.lit(settings.TYPE_PERIOD).alias("period_type_concept_id"),
    )
    return assign_ids(periods, "person_id", ["observation_period_start_date"],
                      id_col="observation_period_id")


def restrict_to_persons(df: DataFrame, persons: DataFrame, person_col: str = "patid") -> DataFrame:
    """Rows of ``df`` whose ``person_col`` is a ``person_id`` of ``persons``; a semi join,
    so rows are neither repeated nor changed."""
    keep = persons.select(F.col("person_id").alias(person_col))
    return df.join(keep, person_col, "left_semi")


def provider(staff: DataFrame, roles: DataFrame, specialty_map: DataFrame) -> DataFrame:
    """One provider per staff row, with the text of its role (``roles``: code, name) and
    the specialty concept of a local code map (source_code, target_concept_id).

    Unknown roles leave both NULL.  Of several texts or concepts for a role, the first in
    order is taken, so no provider is repeated.
    """
    texts = roles.groupBy(F.col("code").alias("role")).agg(F.min("name").alias("specialty_source_value"))
    concepts = specialty_map.groupBy(F.col("source_code").alias("_role")).agg(
        F.min("target_concept_id").alias("specialty_concept_id"))
    return _provider_rows(staff.join(texts, "role", "left").join(concepts, as_text("role") == F.col("_role"), "left"))


def provider_matches(staff: DataFrame, roles: DataFrame, code_map: DataFrame) -> DataFrame:
    """One provider row for each match of a staff row with a text of its role and a row of the
    site's code map with the role as its code.  Staff without a match have none."""
    texts = roles.select(F.col("code").alias("role"), F.col("name").alias("specialty_source_value"))
    concepts = code_map.select(F.col("source_code").alias("_role"), F.col("target_concept_id").alias("specialty_concept_id"))
    return _provider_rows(staff.join(texts, "role").join(concepts, as_text("role") == F.col("_role")))


def _provider_rows(joined: DataFrame) -> DataFrame:
    gender = (F.when(F.col("gender") == 1, settings.GENDER_MALE)
              .when(F.col("gender") == 2, settings.GENDER_FEMALE).otherwise(0))
    return joined.select(
        F.col("staffid").alias("provider_id"), null("string").alias("provider_name"),
        null("string").alias("npi"), null("string").alias("dea"),
        F.col("specialty_concept_id").cast("int"), practice_of("staffid").alias("care_site_id"),
        null("int").alias("year_of_birth"), gender.cast("int").alias("gender_concept_id"),
        as_text("staffid").alias("provider_source_value"), "specialty_source_value",
        F.lit(0).alias("specialty_source_concept_id"),
        F.coalesce(as_text("gender"), F.lit("0")).alias("gender_source_value"),
        F.lit(0).alias("gender_source_concept_id"),
    )


def cdm_source(spark: SparkSession, vocabulary: DataFrame, texts: settings.ReleaseTexts,
               run_date: dt.date) -> DataFrame:
    """The release record; the vocabulary version is that of vocabulary id 'None'.
    Without such a row there is no record."""
    version = vocabulary.filter(F.col("vocabulary_id") == "None").select("vocabulary_version")
    return version.select(
        F.lit(texts.cdm_source_name).alias("cdm_source_name"),
        F.lit(texts.cdm_source_abbreviation).alias("cdm_source_abbreviation"),
        F.lit(texts.cdm_holder).alias("cdm_holder"),
        F.lit(texts.source_description).alias("source_description"),
        F.lit(texts.source_documentation_reference).alias("source_documentation_reference"),
        F.lit(texts.cdm_etl_reference).alias("cdm_etl_reference"),
        F.lit(run_date).alias("source_release_date"),
        F.lit(run_date).alias("cdm_release_date"),
        F.lit(settings.CDM_VERSION).alias("cdm_version"),
        F.col("vocabulary_version"),
    )


def cohort_definition(spark: SparkSession, run_date: dt.date) -> DataFrame:
    """The one cohort definition row of a release; no membership is computed."""
    return spark.range(1).select(
        F.lit(settings.COHORT_DEFINITION_ID).cast("bigint").alias("cohort_definition_id"),
        F.lit(settings.COHORT_DEFINITION_NAME).alias("cohort_definition_name"),
        F.lit("Patients with linked hospital records").alias("cohort_definition_description"),
        null("int").alias("definition_type_concept_id"),
        null("string").alias("cohort_definition_syntax"),
        null("int").alias("subject_concept_id"),
        F.lit(run_date).alias("cohort_initiation_date"),
    )
