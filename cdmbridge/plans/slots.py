"""Decoding of structured ("additional") records.

An additional row holds up to seven raw values whose meaning is given by the entity
row of its record type.  All branches are produced from one scan: each row, already
joined to its entity and its clinical event, is turned into an array of candidate
structs (single slots, value/unit pairs, the score), filtered by the slot rules and
expanded with ``inline``.  Decoding is then three left joins against small
dictionaries, whatever the number of branches:

* values, through one table uniting the lookup, medical and product dictionaries
  keyed by (how the slot is coded, code as text);
* units and qualifiers, through the lookup table;
* the scoring method label, through the lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.functions import null

CLINICAL_COLUMNS = ["eventdate", "constype", "consid", "staffid"]
VALUE_LAYOUT = [
    "patid", "eventdate", "constype", "consid", "staffid", "enttype", "category", "description",
    "data", "value_as_number", "value_as_string", "value_as_date", "unit_source_value",
    "qualifier_source_value", "read_code_description", "gemscript_description", "data_fields",
]


def decode_dictionary(lookup: DataFrame, medical: DataFrame, product: DataFrame) -> DataFrame:
    """(lkup, code text) -> decoded text and descriptions, for every way a slot is coded."""
    from_lookup = lookup.select(
        F.col("lookup_type").alias("_lkup"), F.col("code").cast("string").alias("_key"),
        F.col("text").alias("_text"), null("string").alias("_read_desc"), null("string").alias("_gem_desc"))
    from_medical = medical.select(
        F.lit(settings.LKUP_MEDICAL).alias("_lkup"), F.col("medcode").cast("string").alias("_key"),
        F.col("read_code").alias("_text"), F.col("desc").alias("_read_desc"), null("string").alias("_gem_desc"))
    from_product = product.select(
        F.lit(settings.LKUP_PRODUCT).alias("_lkup"), F.col("prodcode").cast("string").alias("_key"),
        F.col("gemscriptcode").alias("_text"), null("string").alias("_read_desc"),
        F.col("productname").alias("_gem_desc"))
    return from_lookup.unionByName(from_medical).unionByName(from_product)


def lookup_texts(lookup: DataFrame, prefix: str) -> DataFrame:
    """(lookup type name, code text) -> text, with columns named by ``prefix``."""
    return lookup.select(
        F.col("lookup_type").alias(f"{prefix}_lkup"),
        F.col("code").cast("string").alias(f"{prefix}_key"),
        F.col("text").alias(f"{prefix}_text"),
    )


def _candidate(kind: str, slot: int, keep: Column, data: Column, value: Column, lkup: Column,
               decode: bool, unit: Column, aux_value: Column, aux_lkup: Column,
               label_key: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), F.lit(slot).alias("slot"), keep.alias("keep"),
        data.alias("data"), value.alias("value"), lkup.alias("lkup"),
        (lkup if decode else null("string")).alias("decode_lkup"),
        unit.alias("fixed_unit"), aux_value.alias("aux_value"), aux_lkup.alias("aux_lkup"),
        label_key.alias("label_key"),
    )


def _implied_unit(slot: int) -> Column:
    units = settings.IMPLIED_UNITS.get(slot, {})
    expr = null("string")
    for enttype, unit in units.items():
        expr = F.when(F.col("enttype") == enttype, F.lit(unit)).otherwise(expr)
    return expr


def _candidates() -> Column:
    none = null("string")
    enttype = F.col("enttype")
    items = []
    for i, excluded in settings.SLOT_EXCLUDED_TYPES.items():
        keep = F.col("data_fields") >= i
        if excluded:
            keep = keep & ~enttype.isin(*excluded)
        items.append(_candidate("slot", i, F.coalesce(keep, F.lit(False)), F.col(f"_label{i}"),
                                F.col(f"data{i}"), F.col(f"_lkup{i}"), True, _implied_unit(i),
                                none, none, none))
    for value_slot, unit_slot, types in settings.SLOT_PAIRS:
        items.append(_candidate("pair", value_slot, F.coalesce(enttype.isin(*types), F.lit(False)),
                                F.col(f"_label{value_slot}"), F.col(f"data{value_slot}"),
                                F.col(f"_lkup{value_slot}"), True, none,
                                F.col(f"data{unit_slot}"), F.col(f"_lkup{unit_slot}"), none))
    items.append(_candidate("score", 1, F.coalesce(enttype == settings.SCORE_TYPE, F.lit(False)),
                            none, F.col("data1"), F.col("_lkup1"), False, none,
                            F.col("data4"), F.col("_lkup4"), F.col("data3")))
    return F.filter(F.array(*items), lambda c: c["keep"])


def slot_rows(additional: DataFrame, entity: DataFrame, clinical: DataFrame) -> DataFrame:
    """Every candidate row of every branch, undecoded, with the linked clinical event.

    Unknown record types drop (inner join to ``entity``); records without a clinical
    event keep NULL event columns; a record with several clinical events repeats.
    """
    ent = entity.select(
        "enttype", "category", "description", "data_fields",
        *[F.col(f"data{i}").alias(f"_label{i}") for i in range(1, 8)],
        *[F.col(f"data{i}_lkup").alias(f"_lkup{i}") for i in range(1, 8)],
    )
    events = clinical.select("patid", "adid", *CLINICAL_COLUMNS, F.col("sysdate").alias("_entered"))
    rows = additional.join(events, ["patid", "adid"], "left").join(ent, "enttype")  # texts aren't moved with the records
    return rows.select(
        "patid", "adid", "enttype", *CLINICAL_COLUMNS, "_entered", "category", "description", "data_fields",
        F.inline(_candidates()),
    ).drop("keep")


def decode(rows: DataFrame, lookup: DataFrame, medical: DataFrame, product: DataFrame) -> DataFrame:
    """Decoded candidate rows: value text and descriptions, unit, qualifier and label.

    A code with two texts gives two rows; a miss gives NULL.  Codes compare as exact
    text, so ``' 5'`` matches no code 5.
    """
    dictionary = decode_dictionary(lookup, medical, product)
    aux = lookup_texts(lookup, "_aux")
    label = lookup_texts(lookup, "_lab").filter(F.col("_lab_lkup") == settings.LKUP_SCORING)
    out = rows.join(dictionary, (F.col("decode_lkup") == F.col("_lkup")) & (F.col("value") == F.col("_key")), "left")
    out = out.join(aux, (F.col("aux_lkup") == F.col("_aux_lkup")) & (F.col("aux_value") == F.col("_aux_key")), "left")
    out = out.join(label, F.col("label_key") == F.col("_lab_key"), "left")
    coded = F.col("lkup").isin(settings.LKUP_MEDICAL, settings.LKUP_PRODUCT)
    kind = F.col("kind")
    return out.select(
        "patid", "adid", "enttype", "slot", "kind", *CLINICAL_COLUMNS, "_entered", "category",
        "description", "data_fields", "value", "lkup",
        F.when(kind == "score", F.col("_lab_text")).otherwise(F.col("data")).alias("data"),
        F.when((kind != "score") & coded, null("string")).otherwise(F.col("value")).alias("value_as_number"),
        F.col("_text").alias("value_as_string"),
        F.when(F.col("lkup") == settings.LKUP_DATE, F.col("value")).alias("value_as_date"),
        F.when(kind == "slot", F.col("fixed_unit")).when(kind == "pair", F.col("_aux_text"))
        .alias("unit_source_value"),
        F.when(kind == "score", F.col("_aux_text")).alias("qualifier_source_value"),
        F.col("_read_desc").alias("read_code_description"),
        F.col("_gem_desc").alias("gemscript_description"),
    )


def source_value_key(enttype: Column, category: Column, description: Column, data: Column) -> Column:
    """``enttype-category-description-label``; NULL when any part is NULL."""
    return F.concat(enttype.cast("string"), F.lit("-"), category, F.lit("-"), description, F.lit("-"), data)


def additional_values(decoded: DataFrame, with_entry_date: bool = False, repeats: bool = False,
                      by_day: bool = False) -> DataFrame:
    """Distinct decoded values of all branches in the 18-column layout.

    With ``repeats``, copies stay, for use where they are dropped later or don't matter.  So they do
    ``with_entry_date``: each then carries the entry date of its clinical event as ``_keep_entered``.
    ``by_day`` deals the values by person and day, so that a join to the visits needn't move them again.
    """
    key = source_value_key(F.col("enttype"), F.col("category"), F.col("description"), F.col("data"))
    out = decoded.select(*VALUE_LAYOUT, key.alias("source_value"), "_entered")
    if with_entry_date:
        return out.withColumnRenamed("_entered", "_keep_entered")
    out = out.drop("_entered")
    if by_day:
        out = out.repartition("patid", "eventdate")
    return out if repeats else out.distinct()


def map_qualifiers(values: DataFrame) -> DataFrame:
    """Adds ``qualifier_concept_id`` for the thirteen standard qualifier texts (exact match)."""
    table = F.create_map(*[x for text, cid in settings.QUALIFIER_CONCEPTS.items() for x in (F.lit(text), F.lit(cid))])
    return values.withColumn("qualifier_concept_id",
                             F.try_element_at(table, F.col("qualifier_source_value")).cast("int"))


EXTRACT_COLUMNS = [
    "patid", "eventdate", "staffid", "value_as_string", "value_as_number", "value_as_date", "unit_source_value",
    "care_site_id", "constype", "visit_occurrence_id", "qualifier_source_value", "qualifier_concept_id", "data",
    "source_value",
]


def additional_extract(decoded: DataFrame, consultation: DataFrame, persons: DataFrame) -> DataFrame:
    """A stand-alone extract of the decoded structured records of ``persons``
    (column ``person_id``), for people-level exports rather than the stem.

    It differs from :func:`additional_values`: undated rows drop; the consultation
    type comes from the consultation table, joined on (patid, consid); an absent
    unit, qualifier or score label is ''; the care site is the patient id's last five
    digits as text, leading zeros kept; the visit key is the patient id followed by
    the day as ``yyyyMMdd``; the source value key treats NULL parts as empty.  Rows
    are distinct with their consultation, which is then dropped, so equal rows can
    remain; they come out sorted by patient.
    """
    kind = F.col("kind")
    rows = decoded.filter(F.col("eventdate").isNotNull()).join(
        persons.select(F.col("person_id").alias("patid")), "patid", "left_semi")
    types = consultation.select("patid", "consid", F.col("constype").alias("_constype")).distinct()
    rows = rows.join(types, ["patid", "consid"], "left")
    patid_text = F.col("patid").cast("string")
    label = F.when(kind == "score", F.coalesce(F.col("data"), F.lit(""))).otherwise(F.col("data"))
    key = F.concat_ws("", *[F.coalesce(part, F.lit("")) for part in (
        F.col("enttype").cast("string"), F.lit("-"), F.col("category"), F.lit("-"), F.col("description"),
        F.lit("-"), F.col("data"))])
    distinct = rows.select(
        "patid", "eventdate", "consid", "staffid", "value_as_string", "value_as_number", "value_as_date",
        F.coalesce(F.col("unit_source_value"), F.lit("")).alias("unit_source_value"),
        F.substring(patid_text, -5, 5).alias("care_site_id"),
        F.col("_constype").alias("constype"),
        F.concat(patid_text, F.date_format("eventdate", "yyyyMMdd")).alias("visit_occurrence_id"),
        F.coalesce(F.col("qualifier_source_value"), F.lit("")).alias("qualifier_source_value"),
        label.alias("data"), key.alias("source_value"),
    ).distinct().drop("consid")
    # Sorted by every column, so that a patient with very many rows is dealt to several tasks.
    return map_qualifiers(distinct).select(*EXTRACT_COLUMNS).orderBy(*EXTRACT_COLUMNS)
