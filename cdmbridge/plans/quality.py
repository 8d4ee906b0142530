"""Checks and reports around a conversion: source validation, events outside the
observation period, mapping coverage, unmapped codes and cheap estimates.

Every count is pre-aggregated on the large side before it meets another table:
rows are first counted per key (Spark combines them map-side, so a key that holds a
third of all rows becomes one partial count per task), and only those counts are
joined.  A report is a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.functions import practice_of
from cdmbridge.plans.vocabulary import standard_targets

_CHECK_TABLES = ("patient", "consultation", "clinical", "therapy", "additional")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _report(table: str, check: str, failing: DataFrame) -> DataFrame:
    """``failing`` holds one column ``_n`` of per-group counts; their sum (0 when none)."""
    return failing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failing_rows")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"), "failing_rows")


def _count_rows(df: DataFrame, condition: Column) -> DataFrame:
    return df.filter(condition).agg(F.count(F.lit(1)).alias("_n"))


def _unknown_keys(facts: DataFrame, keys: list[Column], known: DataFrame, names: list[str]) -> DataFrame:
    """Rows of ``facts`` whose key (``keys`` named ``names``) is NULL or absent from
    ``known``: counted per key first, then anti-joined to the distinct known keys."""
    per_key = facts.groupBy(*[k.alias(n) for k, n in zip(keys, names)]).agg(F.count(F.lit(1)).alias("_n"))
    missing = per_key.join(known.select(*names).distinct(), names, "left_anti")
    return missing.select("_n")


def source_checks(src) -> DataFrame:
    """One row per (table_name, check) with the number of failing rows, zero included.

    ``repeated_row`` counts every extra copy of a row; ``null_eventdate`` rows without
    a date; ``unknown_patient`` rows whose patient is not in the patient table;
    ``unknown_practice`` patients whose practice is unknown; ``unknown_medcode`` and
    ``unknown_prodcode`` codes that are NULL or absent from their dictionary;
    ``unknown_enttype`` structured records of an unknown type; ``no_clinical_link``
    structured records with no clinical event of the same patient and record number.
    """
    parts = []
    for name in _CHECK_TABLES:
        df = src[name]
        copies = df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_n"))
        parts.append(_report(name, "repeated_row", copies))
    for name in ("consultation", "clinical", "therapy"):
        parts.append(_report(name, "null_eventdate", _count_rows(src[name], F.col("eventdate").isNull())))
    patients = src.patient.select("patid")
    for name in ("consultation", "clinical", "therapy", "additional"):
        parts.append(_report(name, "unknown_patient",
                             _unknown_keys(src[name], [F.col("patid")], patients, ["patid"])))
    practices = src.practice.select(F.col("pracid").alias("_practice"))
    parts.append(_report("patient", "unknown_practice",
                         _unknown_keys(src.patient, [practice_of("patid")], practices, ["_practice"])))
    parts.append(_report("clinical", "unknown_medcode",
                         _unknown_keys(src.clinical, [F.col("medcode")], src.medical, ["medcode"])))
    parts.append(_report("therapy", "unknown_prodcode",
                         _unknown_keys(src.therapy, [F.col("prodcode")], src.product, ["prodcode"])))
    parts.append(_report("additional", "unknown_enttype",
                         _unknown_keys(src.additional, [F.col("enttype")], src.entity, ["enttype"])))
    links = src.clinical.select("patid", "adid")
    per_record = src.additional.groupBy("patid", "adid").agg(F.count(F.lit(1)).alias("_n"))
    unlinked = per_record.join(links.distinct(), ["patid", "adid"], "left_anti").select("_n")
    parts.append(_report("additional", "no_clinical_link", unlinked))
    return _union(parts)


def events_outside_observation(clinical: DataFrame, therapy: DataFrame, periods: DataFrame) -> DataFrame:
    """Per feed: dated rows, and those without a period, before its start or after its
    end.  Rows are counted per (patient, day) before the join to the periods."""
    feeds = []
    for feed, df in (("clinical", clinical), ("therapy", therapy)):
        feeds.append(df.filter(F.col("eventdate").isNotNull()).groupBy("patid", "eventdate").agg(
            F.count(F.lit(1)).alias("_n")).withColumn("feed", F.lit(feed)))
    days = _union(feeds)
    bounds = periods.select(F.col("person_id").alias("patid"), "observation_period_start_date",
                            "observation_period_end_date", F.lit(True).alias("_has_period"))
    joined = days.join(bounds, "patid", "left")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("bigint")

    counts = joined.groupBy("feed").agg(
        total(F.lit(True)).alias("rows_dated"),
        total(F.col("_has_period").isNull()).alias("rows_without_period"),
        total(F.col("eventdate") < F.col("observation_period_start_date")).alias("rows_before"),
        total(F.col("eventdate") > F.col("observation_period_end_date")).alias("rows_after"),
    )
    listed = clinical.sparkSession.createDataFrame([("clinical",), ("therapy",)], "feed string")
    return listed.join(counts, "feed", "left").fillna(0)


def _coded_feeds(src, s2std: DataFrame) -> list[tuple[str, str, DataFrame]]:
    """(feed, vocabulary label, per (code, patient) row counts with a ``_mapped`` flag).

    Rows with a NULL or unknown dictionary key drop.  A code is mapped when it has a
    standard, valid target in its vocabulary, validity dates aside.
    """
    out = []
    for feed, label, facts, dictionary, key, code, vocabs in (
        ("clinical", settings.VOCAB_READ, src.clinical, src.medical, "medcode", "read_code",
         (settings.VOCAB_READ,)),
        ("therapy", "Gemscript", src.therapy, src.product, "prodcode", "gemscriptcode",
         settings.VOCAB_GEMSCRIPT),
    ):
        per_person = facts.groupBy(key, "patid").agg(F.count(F.lit(1)).alias("_n"))
        coded = per_person.join(dictionary.select(key, F.col(code).alias("source_code")), key)
        mapped = standard_targets(s2std, vocabs).select("source_code").distinct().withColumn("_mapped", F.lit(True))
        coded = coded.join(mapped, "source_code", "left").withColumn(
            "_mapped", F.coalesce(F.col("_mapped"), F.lit(False)))
        out.append((feed, label, coded))
    return out


def unmapped_source_codes(src, s2std: DataFrame) -> DataFrame:
    """Codes used by events that reach no standard concept, with event and person counts."""
    parts = []
    for _, label, coded in _coded_feeds(src, s2std):
        parts.append(coded.filter(~F.col("_mapped")).groupBy("source_code").agg(
            F.sum("_n").cast("bigint").alias("event_count"),
            F.count(F.lit(1)).cast("bigint").alias("person_count"),
        ).select(F.lit(label).alias("source_vocabulary"), "source_code", "event_count", "person_count"))
    return _union(parts)


def mapping_coverage(src, s2std: DataFrame) -> DataFrame:
    """Per feed: rows and distinct codes in the dictionary, those mapped, and the share
    of mapped rows."""
    parts = []
    for feed, _, coded in _coded_feeds(src, s2std):
        per_code = coded.groupBy("source_code").agg(F.sum("_n").alias("_rows"), F.first("_mapped").alias("_m"))
        parts.append(per_code.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_total"),
            F.coalesce(F.sum(F.when(F.col("_m"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("rows_mapped"),
            F.count(F.lit(1)).cast("bigint").alias("codes_total"),
            F.count_if(F.col("_m")).cast("bigint").alias("codes_mapped"),
        ).select(F.lit(feed).alias("feed"), "rows_total", "rows_mapped", "codes_total", "codes_mapped",
                 F.when(F.col("rows_total") > 0, F.col("rows_mapped") / F.col("rows_total"))
                 .cast("double").alias("share_mapped")))
    return _union(parts)


def approx_persons_per_concept(condition_occurrence: DataFrame, lg_size: int = 14) -> DataFrame:
    """Distinct persons per condition concept, estimated with HyperLogLog sketches that
    merge map-side, so a concept held by most persons costs no more than others.  Small
    counts are all but exact; at 2**14 entries the standard error is 0.7 %."""
    return condition_occurrence.filter(F.col("condition_concept_id").isNotNull()).groupBy(
        "condition_concept_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person_id", F.lit(lg_size))).cast("double").alias("approx_person_count"))


def approx_value_quantiles(measurement: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count, median and 90th percentile of the values of each measurement concept,
    from mergeable quantile summaries (rank error at most count / ``accuracy``)."""
    values = measurement.filter(F.col("value_as_number").isNotNull()).select(
        "measurement_concept_id", F.col("value_as_number").cast("double").alias("_v"))
    quantiles = F.percentile_approx("_v", [0.5, 0.9], accuracy)
    return values.groupBy("measurement_concept_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("value_count"), quantiles.alias("_q")
    ).select("measurement_concept_id", "value_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
