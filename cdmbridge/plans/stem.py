"""The stem: every harmonised event in one 22-column layout.

Each feed is mapped to concepts on its code dictionary first (a small map), then
joined once to the visits of its day.  The stem is the distinct union of the feeds
with dense ids in person order; the seven clinical tables are cut from it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.functions import DECIMAL, midnight, null, parse_decimal
from cdmbridge.operators import assign_ids
from cdmbridge.plans import vocabulary
from cdmbridge.plans.visits import attach_visit


def _on_visit_days(df: DataFrame, visits: DataFrame | None) -> DataFrame:
    """Rows on visit days with their ``visit_occurrence_id``.  Without ``visits`` the
    id is left NULL and no row drops: :func:`stem` joins the united feeds to the
    visits once."""
    if visits is None:
        return df.withColumn("visit_occurrence_id", F.lit(None).cast("bigint"))
    return attach_visit(df, visits, "patid", "eventdate", "inner")

STEM_TYPES = {
    "domain_id": "string", "person_id": "bigint", "visit_occurrence_id": "bigint",
    "provider_id": "bigint", "start_datetime": "timestamp_ntz", "concept_id": "int",
    "source_value": "string", "source_concept_id": "int", "type_concept_id": "int",
    "start_date": "date", "operator_concept_id": "int", "unit_concept_id": "int",
    "unit_source_value": "string", "end_date": "date", "sig": "string",
    "range_high": DECIMAL, "range_low": DECIMAL, "value_as_number": DECIMAL,
    "value_as_concept_id": "int", "value_source_value": "string", "value_as_string": "string",
}
STEM_COLUMNS = list(STEM_TYPES)
RESULT_COLUMNS = ["operator_concept_id", "unit_concept_id", "unit_source_value", "sig", "range_high", "range_low",
                  "value_as_number", "value_as_concept_id", "value_source_value", "value_as_string"]
VISITS_PER_TASK = 100_000  # with their events, a few hundred MB when sorted


NARROW_COLUMNS = [*(c for c in STEM_COLUMNS if c not in ("start_datetime", *RESULT_COLUMNS)), "_result"]


def _narrow(rows: DataFrame, *others: str) -> DataFrame:
    """Stem rows as they travel and are compared.  Most events have no result, so those columns
    are held in one, which is NULL then.  It sorts as they would, with NULLs last."""
    parts = [part for c in RESULT_COLUMNS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    result = F.when(reduce(or_, [F.col(c).isNotNull() for c in RESULT_COLUMNS]), F.struct(*parts))
    return rows.withColumn("_result", result).select(*NARROW_COLUMNS, *others)


def _whole(narrow: DataFrame, *others: str) -> DataFrame:
    """The stem rows that :func:`_narrow` was given."""
    values = {"start_datetime": midnight("start_date"), **{c: F.col("_result")[c] for c in RESULT_COLUMNS}}
    return narrow.withColumns(values).select(*others, *STEM_COLUMNS)


def stem_row(**given: Column) -> list[Column]:
    """The 21 stem columns in order, typed; columns not given are NULL."""
    return [(given[c] if c in given else F.lit(None)).cast(t).alias(c) for c, t in STEM_TYPES.items()]


def stem_coded_events(mapped: DataFrame, visits: DataFrame | None, type_concept_id: int,
                      extra: dict[str, Column] | None = None) -> DataFrame:
    """Stem rows of a feed mapped through its code dictionary, on visit days only.

    ``mapped`` has patid, eventdate, staffid, the code as ``source_value``,
    ``source_concept_id``, ``concept_id`` and ``domain_id``.
    """
    on_visit = _on_visit_days(mapped, visits)
    cols = dict(
        domain_id=F.col("domain_id"), person_id=F.col("patid"),
        visit_occurrence_id=F.col("visit_occurrence_id"), provider_id=F.col("staffid"),
        start_datetime=midnight("eventdate"), concept_id=F.col("concept_id"),
        source_value=F.col("source_value"), source_concept_id=F.col("source_concept_id"),
        type_concept_id=F.lit(type_concept_id), start_date=F.col("eventdate"),
    )
    cols.update(extra or {})
    passthrough = [c for c in on_visit.columns if c.startswith("_keep_")]
    return on_visit.select(*stem_row(**cols), *passthrough)


def medical_events(feed: DataFrame, read_map: DataFrame) -> DataFrame:
    """A medcode-coded feed with Read code, concepts and domain (unknown codes drop)."""
    return feed.join(read_map, "medcode").withColumnRenamed("read_code", "source_value")


def stem_clinical(clinical: DataFrame, read_map: DataFrame, visits: DataFrame | None,
                  type_concept_id: int = settings.TYPE_EHR_RECORD) -> DataFrame:
    """Clinical (and referral or immunisation) events on visit days."""
    return stem_coded_events(medical_events(clinical, read_map), visits, type_concept_id)


def stem_referral(referral: DataFrame, read_map: DataFrame, visits: DataFrame) -> DataFrame:
    """Referral events (clinical layout, Read-coded by medcode) on visit days, with
    the referral type concept."""
    return stem_clinical(referral, read_map, visits, settings.TYPE_REFERRAL)


def stem_immunisation(immunisation: DataFrame, read_map: DataFrame, visits: DataFrame) -> DataFrame:
    """Immunisation events (clinical layout, Read-coded by medcode) on visit days,
    typed as electronic health record entries like clinical events."""
    return stem_clinical(immunisation, read_map, visits, settings.TYPE_EHR_RECORD)


def stem_therapy(dated: DataFrame, visits: DataFrame | None, sig: Column | None = None) -> DataFrame:
    """Prescriptions on visit days; ``dated`` is the output of ``map_codes_at_date``
    over prescriptions that carry ``end_date``."""
    mapped = dated.withColumnRenamed("gemscriptcode", "source_value")
    return stem_coded_events(mapped, visits, settings.TYPE_PRESCRIPTION,
                             {"end_date": F.col("end_date"), "sig": sig if sig is not None else null("string")})


def value_concept_table(s2std: DataFrame, concept: DataFrame) -> DataFrame:
    """The concepts a decoded value can name: (``_vkind``, ``_vkey``) to ``_vcid``, one
    row per key: the lowest standard target of a Read or Gemscript code, and the
    qualifier concepts by name."""
    read = vocabulary.standard_targets(s2std, settings.VOCAB_READ).groupBy(
        F.col("source_code").alias("_vkey")).agg(F.min("target_concept_id").alias("_vcid")).withColumn(
        "_vkind", F.lit("read"))
    drug = vocabulary.standard_targets(s2std, settings.VOCAB_GEMSCRIPT).groupBy(
        F.col("source_code").alias("_vkey")).agg(F.min("target_concept_id").alias("_vcid")).withColumn(
        "_vkind", F.lit("drug"))
    qual = vocabulary.value_concepts_by_name(concept).select(
        F.col("_qual_name").alias("_vkey"), F.col("_qual_concept").alias("_vcid"), F.lit("qual").alias("_vkind"))
    return read.unionByName(drug).unionByName(qual)


def resolve_value_concept(values: DataFrame, table: DataFrame) -> DataFrame:
    """Adds ``value_as_concept_id``: the first test that holds decides and a miss
    gives NULL: a condition Read code, a drug Gemscript code, else a qualifier name.
    ``table`` comes from :func:`value_concept_table`."""
    kind = (F.when(F.col("data") == "Read code for condition", F.lit("read"))
            .when(F.col("data") == "Drug code", F.lit("drug"))
            .when(F.col("qualifier_source_value").isNotNull(), F.lit("qual")))
    key = (F.when(F.col("data").isin("Read code for condition", "Drug code"), F.col("value_as_string"))
           .otherwise(F.col("qualifier_source_value")))
    keyed = values.withColumn("_kind", kind).withColumn("_key", key)
    out = keyed.join(table, (F.col("_kind") == F.col("_vkind")) & (F.col("_key") == F.col("_vkey")), "left")
    return out.select(*values.columns, F.col("_vcid").cast("int").alias("value_as_concept_id"))


def local_code_map(s2std: DataFrame, concept: DataFrame, vocab: str) -> DataFrame:
    """Per code of a local vocabulary: each standard valid target with its domain, or
    one row with no concept and the domain of the lowest-id concept with the code."""
    targets = vocabulary.standard_targets(s2std, vocab).select(
        F.col("source_code").alias("_code"), F.col("target_concept_id").alias("_target"),
        F.col("target_domain_id").alias("_target_domain"))
    own = concept.filter(F.col("vocabulary_id") == vocab).groupBy(F.col("concept_code").alias("_code")).agg(
        F.min_by("domain_id", "concept_id").alias("_own_domain"))
    return own.join(targets, "_code", "full").select(
        "_code", "_target", F.coalesce("_target_domain", "_own_domain").alias("_domain"))


def stem_additional(resolved: DataFrame, visits: DataFrame | None, local: DataFrame, units: DataFrame) -> DataFrame:
    """Decoded additional values on visit days, mapped through the local record-type
    vocabulary by their source value (``local`` from :func:`local_code_map`; ``units``
    from :func:`vocabulary.unit_concepts`)."""
    rows = resolved.join(local, F.col("source_value") == F.col("_code"), "left")
    rows = rows.join(units, F.col("unit_source_value") == F.col("_unit_code"), "left")
    rows = _on_visit_days(rows, visits)
    keep = [c for c in rows.columns if c.startswith("_keep_")]
    return rows.select(*stem_row(
        domain_id=F.coalesce(F.col("_domain"), F.lit(settings.DOMAIN_DEFAULT)),
        person_id=F.col("patid"), visit_occurrence_id=F.col("visit_occurrence_id"),
        provider_id=F.col("staffid"), start_datetime=midnight("eventdate"),
        concept_id=F.col("_target"), source_value=F.col("source_value"), source_concept_id=F.lit(0),
        type_concept_id=F.lit(settings.TYPE_ADDITIONAL), start_date=F.col("eventdate"),
        unit_concept_id=F.col("unit_concept_id"), unit_source_value=F.col("unit_source_value"),
        end_date=F.col("eventdate"), value_as_number=parse_decimal("value_as_number"),
        value_as_concept_id=F.col("value_as_concept_id"),
        value_source_value=F.col("qualifier_source_value"), value_as_string=F.col("value_as_string"),
    ), *keep)


def stem_lab(labs: DataFrame, visits: DataFrame, local_map: DataFrame, result_concepts: DataFrame,
             concept: DataFrame) -> DataFrame:
    """Decoded laboratory results on visit days as measurement rows.

    The concept comes from the local test vocabulary, looked up by the result's
    ``map_value``; operator, unit and qualifier texts resolve to standard concepts.
    """
    ops = result_concepts.filter(F.col("lookup_type_id") == settings.LOOKUP_OPERATOR).groupBy(
        F.col("text").alias("_op_text")).agg(F.min("concept_id").alias("_op"))
    units = vocabulary.unit_concepts(concept)
    quals = vocabulary.value_concepts_by_name(concept)
    rows = labs.join(local_map, F.col("map_value") == F.col("_code"), "left")
    rows = rows.join(ops, F.col("operator") == F.col("_op_text"), "left")
    rows = rows.join(units, F.col("unit") == F.col("_unit_code"), "left")
    rows = rows.join(quals, F.col("value_as_concept_id") == F.col("_qual_name"), "left")
    rows = _on_visit_days(rows, visits)
    return rows.select(*stem_row(
        domain_id=F.coalesce(F.col("_domain"), F.lit(settings.DOMAIN_DEFAULT)),
        person_id=F.col("patid"), visit_occurrence_id=F.col("visit_occurrence_id"),
        provider_id=F.col("staffid"), start_datetime=midnight("eventdate"), concept_id=F.col("_target"),
        source_value=F.col("read_code"), source_concept_id=F.lit(0), type_concept_id=F.lit(settings.TYPE_LAB),
        start_date=F.col("eventdate"), operator_concept_id=F.coalesce(F.col("_op"), F.lit(0)),
        unit_concept_id=F.col("unit_concept_id"), unit_source_value=F.col("unit"),
        range_high=parse_decimal("range_high"), range_low=parse_decimal("range_low"),
        value_as_number=parse_decimal("value_as_number"), value_as_concept_id=F.col("_qual_concept"),
        value_source_value=F.col("value_as_concept_id"),
    ))


def stem_flagged_labs(results: DataFrame, concept: DataFrame) -> DataFrame:
    """Laboratory results with their standard concepts (``labs.range_flags``) as stem rows, without
    visits.  The domain is that of the concept; operator, unit and qualifier become concepts."""
    usable = concept.filter((F.col("standard_concept") == "S") & F.col("invalid_reason").isNull())
    operators = usable.filter(F.col("domain_id") == settings.DOMAIN_OPERATOR).groupBy(
        F.col("concept_name").alias("operator")).agg(F.min("concept_id").alias("_op"))
    own = concept.select("concept_id", F.col("domain_id").alias("_domain"))
    rows = results.join(own, "concept_id", "left").join(operators, "operator", "left")
    rows = rows.join(vocabulary.unit_concepts(concept), F.col("unit") == F.col("_unit_code"), "left")
    rows = rows.join(vocabulary.value_concepts_by_name(concept), F.col("qualifier") == F.col("_qual_name"), "left")
    return rows.select(*stem_row(
        domain_id=F.coalesce(F.col("_domain"), F.lit(settings.DOMAIN_DEFAULT)), person_id=F.col("patid"),
        provider_id=F.col("staffid"), start_datetime=midnight("eventdate"), concept_id=F.col("concept_id"),
        source_value=F.col("read_code"), source_concept_id=F.lit(0), type_concept_id=F.lit(settings.TYPE_LAB),
        start_date=F.col("eventdate"), operator_concept_id=F.coalesce(F.col("_op"), F.lit(0)),
        unit_concept_id=F.col("unit_concept_id"), unit_source_value=F.col("unit"), range_high=F.col("range_high"),
        range_low=F.col("range_low"), value_as_number=F.col("value"), value_as_concept_id=F.col("_qual_concept"),
        value_source_value=F.col("qualifier"),
    ))


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def stem_rows(feeds: list[DataFrame], days: DataFrame) -> DataFrame:
    """The feeds (built without visits) united, on visit ``days`` only, repeats included
    and with neither stem nor visit ids: all that counts and spans need."""
    rows = union_feeds([f.select(*STEM_COLUMNS) for f in feeds])
    return _on_days(rows, days).withColumn("id", F.lit(None).cast("bigint"))


def _on_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    keys = days.select(F.col("person_id").alias("_vp"), F.col("visit_start_date").alias("_vd"))
    return rows.join(keys, (F.col("person_id") == F.col("_vp")) & (F.col("start_date") == F.col("_vd")), "left_semi")


def distinct_rows(feeds: list[DataFrame], days: DataFrame) -> DataFrame:
    """The distinct rows of :func:`stem_rows`."""
    rows = _narrow(union_feeds([f.select(*STEM_COLUMNS) for f in feeds]))
    return _whole(_on_days(rows, days).distinct()).withColumn("id", F.lit(None).cast("bigint"))


def stem(feeds: list[DataFrame], visits: DataFrame | None = None, domains: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct union of the feeds on all 21 columns, with dense ids in person order.

    With ``visits``, the feeds were built without them: the united rows are joined
    to the visits once (rows off visit days drop), instead of once per feed.  Then ``domains``
    may name those to return, with the ids that they have among all rows.
    """
    rows = union_feeds([f.select(*STEM_COLUMNS) for f in feeds])
    if visits is not None:
        return _numbered_on_visits(rows, visits, domains)
    return assign_ids(rows, "person_id", ["start_date", "domain_id", "concept_id"], id_col="id", distinct=True)


def _numbered_on_visits(rows: DataFrame, visits: DataFrame, domains: tuple[str, ...] | None) -> DataFrame:
    """The distinct ``rows`` (without visits) that fall on visit days, with the day's visit and ids.

    The visits are put among the rows, and all are dealt by ranges of person and day.  So the
    rows, which are wide, move only once.  They are also sorted only once, in the order of the ids:
    there a copy follows its like, and a day's visit is among its rows.  The number of ranges
    follows the number of visits, so that a range is sorted in memory however large the extract is.
    """
    day = ["person_id", "start_date"]
    ranges = max(visits.sparkSession.sparkContext.defaultParallelism, visits.count() // VISITS_PER_TASK + 1)
    marks = visits.select(*stem_row(person_id=F.col("person_id"), start_date=F.col("visit_start_date"),
                                    visit_occurrence_id=F.col("visit_occurrence_id")))
    narrow = _narrow(rows.unionByName(marks).dropna(subset=day))
    # A day's rows share their visit, so it needn't be compared.
    rest = [c for c in NARROW_COLUMNS if c not in (*day, "_result", "domain_id", "concept_id", "visit_occurrence_id", "end_date")]
    order = [F.col(c).asc_nulls_last() for c in ("domain_id", "concept_id", *rest, "_result", "end_date")]
    within = Window.partitionBy(*day).orderBy(*order)
    whole_day = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*NARROW_COLUMNS)
    found = narrow.repartitionByRange(ranges, *[F.col(c).asc() for c in day]).withColumns({
        "_visit": F.max("visit_occurrence_id").over(whole_day), "_copy": values.eqNullSafe(F.lag(values).over(within))})
    found = found.filter(F.col("visit_occurrence_id").isNull() & F.col("_visit").isNotNull() & ~F.col("_copy"))
    found = found.drop("visit_occurrence_id", "_copy").withColumnRenamed("_visit", "visit_occurrence_id")
    only = None if domains is None else F.col("domain_id").isin(*domains)
    numbered = assign_ids(found, "person_id", id_col="id", key=[*[F.col(c).asc() for c in day], *order], only=only)
    return _whole(numbered, "id")


def stem_with_entry_dates(feeds: list[DataFrame], days: DataFrame) -> DataFrame:
    """The rows of :func:`stem_rows` with ``entered``, the entry date of the source row behind each
    (feeds carry it as ``_keep_entered``)."""
    rows = union_feeds([f.select(*STEM_COLUMNS, F.col("_keep_entered").alias("entered")) for f in feeds])
    return _on_days(rows, days)
