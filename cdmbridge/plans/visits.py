"""Visits reconstructed from events.

A visit detail is a distinct (person, day, consultation, staff, consultation type) of
a dated event that belongs to a known consultation; a visit is a person's day.  Ids
are dense and ordered by person and day, so the previous detail or visit of the same
person is simply the previous id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.functions import as_text, midnight, null, practice_of
from cdmbridge.operators import assign_ids


def event_days(*feeds: DataFrame) -> DataFrame:
    """Distinct (patid, eventdate, consid, staffid) of the dated rows of the feeds.

    The feeds are united first and deduplicated once (partial aggregation on each
    side), so the consultation join below runs once for all feeds.
    """
    rows = None
    for feed in feeds:
        part = feed.select("patid", "eventdate", "consid", "staffid").filter(F.col("eventdate").isNotNull())
        rows = part if rows is None else rows.unionByName(part)
    return rows.distinct()


def detail_rows(days: DataFrame, consultation: DataFrame) -> DataFrame:
    """Visit-detail tuples: event days whose consultation id is known, with the
    consultation's type.  Consultations join on ``consid`` alone."""
    types = consultation.select("consid", "constype").distinct()
    return days.join(types, "consid").select("patid", "eventdate", "consid", "staffid", "constype").distinct()


def detail_values(tuples: DataFrame) -> DataFrame:
    """The visit-detail columns that the day's visit takes its maxima from, without
    ids: a visit does not wait for the details to be numbered."""
    return tuples.select(
        F.col("patid").alias("person_id"), F.col("eventdate").alias("visit_detail_start_date"),
        F.col("staffid").alias("provider_id"), practice_of("patid").alias("care_site_id"),
        as_text("constype").alias("visit_detail_source_value"),
    )


def visit_detail_base(tuples: DataFrame) -> DataFrame:
    """Visit details with dense ids and the link to the person's previous detail."""
    rows = tuples.select(
        F.col("patid").alias("person_id"),
        F.col("eventdate").alias("visit_detail_start_date"),
        "consid", F.col("staffid").alias("provider_id"), "constype",
    )
    numbered = assign_ids(
        rows, "person_id", ["visit_detail_start_date", "consid", "provider_id", "constype"],
        id_col="visit_detail_id", previous_col="_previous",
    )
    previous = F.col("_previous")
    return numbered.select(
        "visit_detail_id", "person_id",
        null("int").alias("visit_detail_concept_id"),
        "visit_detail_start_date",
        midnight("visit_detail_start_date").alias("visit_detail_start_datetime"),
        F.col("visit_detail_start_date").alias("visit_detail_end_date"),
        midnight("visit_detail_start_date").alias("visit_detail_end_datetime"),
        F.lit(settings.TYPE_EHR_RECORD).alias("visit_detail_type_concept_id"),
        "provider_id",
        practice_of("person_id").alias("care_site_id"),
        as_text("constype").alias("visit_detail_source_value"),
        F.lit(0).alias("visit_detail_source_concept_id"),
        null("int").alias("admitted_from_concept_id"),
        null("string").alias("admitted_from_source_value"),
        null("string").alias("discharged_to_source_value"),
        null("int").alias("discharged_to_concept_id"),
        previous.cast("bigint").alias("preceding_visit_detail_id"),
        previous.cast("bigint").alias("parent_visit_detail_id"),
    )


def visit_days(details: DataFrame) -> DataFrame:
    """One row per person and day with the three independent maxima of its details;
    the source value is compared as text."""
    return details.groupBy("person_id", F.col("visit_detail_start_date").alias("visit_start_date")).agg(
        F.max("provider_id").alias("provider_id"),
        F.max("care_site_id").alias("care_site_id"),
        F.max(F.col("visit_detail_source_value").cast("string")).alias("visit_source_value"),
    )


def visit_occurrence(days: DataFrame) -> DataFrame:
    """Visits from person-day maxima: id = rank of (person, day), linked to the
    person's previous visit."""
    numbered = assign_ids(
        days, "person_id", ["visit_start_date"], id_col="visit_occurrence_id",
        previous_col="_previous",
    )
    previous = F.col("_previous")
    return numbered.select(
        "visit_occurrence_id", "person_id",
        null("int").alias("visit_concept_id"),
        "visit_start_date", midnight("visit_start_date").alias("visit_start_datetime"),
        F.col("visit_start_date").alias("visit_end_date"),
        midnight("visit_start_date").alias("visit_end_datetime"),
        F.lit(settings.TYPE_EHR_RECORD).alias("visit_type_concept_id"),
        "provider_id", "care_site_id", "visit_source_value",
        F.lit(0).alias("visit_source_concept_id"),
        null("int").alias("admitted_from_concept_id"),
        null("string").alias("admitted_from_source_value"),
        null("int").alias("discharged_to_concept_id"),
        null("string").alias("discharged_to_source_value"),
        previous.cast("bigint").alias("preceding_visit_occurrence_id"),
    )


def attach_visit(df: DataFrame, visits: DataFrame, person: str, date: str, how: str = "inner") -> DataFrame:
    """Add ``visit_occurrence_id`` by person and day.  Inner drops rows with no visit."""
    keys = visits.select(
        F.col("person_id").alias("_vp"), F.col("visit_start_date").alias("_vd"), "visit_occurrence_id")
    joined = df.join(keys, (F.col(person) == F.col("_vp")) & (F.col(date) == F.col("_vd")), how)
    return joined.drop("_vp", "_vd")


def visit_detail(details: DataFrame, visits: DataFrame) -> DataFrame:
    """Visit details with their day's visit id."""
    return attach_visit(details, visits, "person_id", "visit_detail_start_date", "left")


EVENT_COLUMNS = ["patid", "eventdate", "consid", "staffid"]


def day_maxima(feeds: list[DataFrame], consultation: DataFrame) -> DataFrame:
    """Per person and day: the maxima of provider, care site and source value over the
    dated events of the feeds that belong to a known consultation.  Works on streams
    and on tables alike."""
    events = feeds[0].select(*EVENT_COLUMNS)
    for feed in feeds[1:]:
        events = events.unionByName(feed.select(*EVENT_COLUMNS))
    types = consultation.select("consid", "constype").distinct()
    details = events.filter(F.col("eventdate").isNotNull()).join(types, "consid")
    return details.groupBy(F.col("patid").alias("person_id"), F.col("eventdate").alias("visit_start_date")).agg(
        F.max("staffid").alias("provider_id"),
        F.max(practice_of("patid")).alias("care_site_id"),
        F.max(as_text("constype")).alias("visit_source_value"),
    )
