"""Code maps and concept lookups.

Vocabulary tables can hold millions of rows, so they are filtered to the vocabulary
a feed uses and joined to the (small) code dictionary first.  The facts are then
joined once, to a map keyed by the feed's own code, which has one row per code and
target and is small enough for Spark to broadcast when its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.operators import descendants, transitive_closure

MAP_COLUMNS = [
    "source_code", "source_concept_id", "source_code_description", "source_vocabulary_id",
    "source_domain_id", "source_concept_class_id", "source_valid_start_date",
    "source_valid_end_date", "source_invalid_reason", "target_concept_id", "target_concept_name",
    "target_vocabulary_id", "target_domain_id", "target_concept_class_id",
    "target_invalid_reason", "target_standard_concept",
]


def _source_side(concept: DataFrame) -> DataFrame:
    return concept.select(
        F.col("concept_code").alias("source_code"),
        F.col("concept_id").alias("source_concept_id"),
        F.col("concept_name").alias("source_code_description"),
        F.col("vocabulary_id").alias("source_vocabulary_id"),
        F.col("domain_id").alias("source_domain_id"),
        F.col("concept_class_id").alias("source_concept_class_id"),
        F.col("valid_start_date").alias("source_valid_start_date"),
        F.col("valid_end_date").alias("source_valid_end_date"),
        F.col("invalid_reason").alias("source_invalid_reason"),
    )


def _target_side(concept: DataFrame) -> DataFrame:
    return concept.select(
        F.col("concept_id").alias("target_concept_id"),
        F.col("concept_name").alias("target_concept_name"),
        F.col("vocabulary_id").alias("target_vocabulary_id"),
        F.col("domain_id").alias("target_domain_id"),
        F.col("concept_class_id").alias("target_concept_class_id"),
        F.col("invalid_reason").alias("target_invalid_reason"),
        F.col("standard_concept").alias("target_standard_concept"),
    )


def _local_rows(local_map: DataFrame, concept: DataFrame, valid_only: bool) -> DataFrame:
    """Valid rows of a local ``source_to_concept_map``, both ends described from
    ``concept`` (with ``valid_only``, from its valid rows).

    The source class comes from the target concept, as the local map has none.
    """
    lm = local_map.filter(F.col("invalid_reason").isNull())
    if valid_only:
        concept = concept.filter(F.col("invalid_reason").isNull())
    src = concept.select(
        F.col("concept_id").alias("_sid"), F.col("domain_id").alias("source_domain_id"),
        F.col("valid_start_date").alias("source_valid_start_date"),
        F.col("valid_end_date").alias("source_valid_end_date"),
    )
    tgt = _target_side(concept)
    joined = (
        lm.join(src, lm["source_concept_id"] == src["_sid"], "left")
        .join(tgt, lm["target_concept_id"] == tgt["target_concept_id"], "left")
    )
    return joined.select(
        lm["source_code"], lm["source_concept_id"], lm["source_code_description"],
        lm["source_vocabulary_id"], F.col("source_domain_id"),
        tgt["target_concept_class_id"].alias("source_concept_class_id"),
        F.col("source_valid_start_date"), F.col("source_valid_end_date"),
        lm["invalid_reason"].alias("source_invalid_reason"), lm["target_concept_id"],
        tgt["target_concept_name"], lm["target_vocabulary_id"], tgt["target_domain_id"],
        tgt["target_concept_class_id"], tgt["target_invalid_reason"], tgt["target_standard_concept"],
    )


def source_to_source(concept: DataFrame, local_map: DataFrame | None = None) -> DataFrame:
    """Every concept, valid or not, mapped to itself and described on both ends,
    plus valid local map rows; distinct rows."""
    own = concept.select(
        F.col("concept_code").alias("source_code"),
        F.col("concept_id").alias("source_concept_id"),
        F.col("concept_name").alias("source_code_description"),
        F.col("vocabulary_id").alias("source_vocabulary_id"),
        F.col("domain_id").alias("source_domain_id"),
        F.col("concept_class_id").alias("source_concept_class_id"),
        F.col("valid_start_date").alias("source_valid_start_date"),
        F.col("valid_end_date").alias("source_valid_end_date"),
        F.col("invalid_reason").alias("source_invalid_reason"),
        F.col("concept_id").alias("target_concept_id"),
        F.col("concept_name").alias("target_concept_name"),
        F.col("vocabulary_id").alias("target_vocabulary_id"),
        F.col("domain_id").alias("target_domain_id"),
        F.col("concept_class_id").alias("target_concept_class_id"),
        F.col("invalid_reason").alias("target_invalid_reason"),
        F.col("standard_concept").alias("target_standard_concept"),
    )
    if local_map is not None:
        own = own.unionByName(_local_rows(local_map, concept, valid_only=False))
    return own.distinct()


def source_to_standard(
    concept: DataFrame, relationship: DataFrame, local_map: DataFrame | None = None
) -> DataFrame:
    """Valid concept -> valid 'maps to' edge (any letter case) -> valid concept.

    One source may have several targets; repeated edges give repeated rows.  Valid
    local map rows are added, described from valid concepts only.
    """
    valid = concept.filter(F.col("invalid_reason").isNull())
    edges = relationship.filter(
        (F.lower(F.col("relationship_id")) == "maps to") & F.col("invalid_reason").isNull()
    ).select("concept_id_1", "concept_id_2")
    src = _source_side(valid)
    tgt = _target_side(valid)
    mapped = (
        edges.join(src, edges["concept_id_1"] == src["source_concept_id"])
        .join(tgt, edges["concept_id_2"] == tgt["target_concept_id"])
        .select(*MAP_COLUMNS)
    )
    if local_map is not None:
        mapped = mapped.unionByName(_local_rows(local_map, concept, valid_only=True))
    return mapped


def standard_targets(s2std: DataFrame, vocabularies: tuple[str, ...] | str) -> DataFrame:
    """Map rows of the given source vocabularies whose target is standard and valid."""
    vocabs = (vocabularies,) if isinstance(vocabularies, str) else tuple(vocabularies)
    return s2std.filter(
        F.col("source_vocabulary_id").isin(*vocabs)
        & (F.col("target_standard_concept") == "S")
        & F.col("target_invalid_reason").isNull()
    )


def code_map(
    dictionary: DataFrame,
    key: str,
    code: str,
    vocabularies: tuple[str, ...] | str,
    s2s: DataFrame,
    s2std: DataFrame,
    concept: DataFrame,
) -> DataFrame:
    """Per dictionary key: its code, ``source_concept_id``, each standard target
    (``concept_id``, ``target_domain_id``; one row with NULLs when none) and the
    ``domain_id`` an event with that code is routed to.

    The domain is the target's when there is a target other than 0; else that of the
    lowest-id concept with the code in the feed's vocabularies, whatever its validity;
    else 'Observation'.
    """
    vocabs = (vocabularies,) if isinstance(vocabularies, str) else tuple(vocabularies)
    codes = dictionary.select(key, code).filter(F.col(code).isNotNull())
    source_ids = (
        s2s.filter(F.col("source_vocabulary_id").isin(*vocabs))
        .groupBy(F.col("source_code").alias(code))
        .agg(F.min("source_concept_id").alias("source_concept_id"))
    )
    targets = standard_targets(s2std, vocabs).select(
        F.col("source_code").alias(code),
        F.col("target_concept_id").alias("concept_id"),
        "target_domain_id",
    )
    own_domain = (
        concept.filter(F.col("vocabulary_id").isin(*vocabs))
        .groupBy(F.col("concept_code").alias(code))
        .agg(F.min_by("domain_id", "concept_id").alias("_own_domain"))
    )
    mapped = codes.join(source_ids, code, "left").join(targets, code, "left").join(own_domain, code, "left")
    has_target = F.col("concept_id").isNotNull() & (F.col("concept_id") != 0)
    domain = F.when(has_target, F.col("target_domain_id")).otherwise(
        F.coalesce(F.col("_own_domain"), F.lit(settings.DOMAIN_DEFAULT))
    )
    return mapped.select(key, code, "source_concept_id", "concept_id", "target_domain_id", domain.alias("domain_id"))


def map_codes(events: DataFrame, dictionary: DataFrame, key: str, code: str, code_map_df: DataFrame) -> DataFrame:
    """Events with a known code, each with its code and every standard target.

    Events whose key is NULL or unknown to the dictionary drop; a code with two
    targets gives two rows.  ``code_map_df`` comes from :func:`code_map`.
    """
    return events.join(code_map_df, key, "inner")


def dated_code_map(
    dictionary: DataFrame, key: str, code: str, vocabularies: tuple[str, ...],
    s2s: DataFrame, s2std: DataFrame, concept: DataFrame,
) -> dict[str, DataFrame]:
    """Per dictionary key, the map rows that can apply to its code, each with the
    validity range (``_from``, ``_to``) of the source code:

    * ``codes``: key and code;
    * ``sources``: candidate ``source_concept_id``;
    * ``targets``: candidate standard ``concept_id`` and ``target_domain_id``;
    * ``domains``: the domain of the lowest-id concept with the code, any validity.
    """
    codes = dictionary.select(key, code).filter(F.col(code).isNotNull())
    sources = s2s.filter(F.col("source_vocabulary_id").isin(*vocabularies)).select(
        F.col("source_code").alias(code), "source_concept_id",
        F.col("source_valid_start_date").alias("_from"), F.col("source_valid_end_date").alias("_to"),
    )
    targets = standard_targets(s2std, vocabularies).select(
        F.col("source_code").alias(code), F.col("target_concept_id").alias("concept_id"),
        "target_domain_id",
        F.col("source_valid_start_date").alias("_from"), F.col("source_valid_end_date").alias("_to"),
    )
    domains = (
        concept.filter(F.col("vocabulary_id").isin(*vocabularies))
        .groupBy(F.col("concept_code").alias(code))
        .agg(F.min_by("domain_id", "concept_id").alias("_own_domain"))
    )
    return {
        "codes": codes,
        "sources": codes.join(sources, code).drop(code),
        "targets": codes.join(targets, code).drop(code),
        "domains": codes.join(domains, code).drop(code),
    }


def lowest_at_date(ranges: DataFrame, key: str, value: str) -> DataFrame:
    """The rows (key, value, _from, _to) cut into ranges that don't overlap, each with the lowest
    value valid on its days.  A code has few rows, so they are compared within its own group."""
    rows = ranges.filter(F.col("_from") <= F.col("_to")).groupBy(key).agg(
        F.collect_set(F.struct("_from", "_to", value)).alias("_rows"))
    cuts = rows.withColumn("_starts", F.array_sort(F.array_distinct(F.flatten(F.transform(
        "_rows", lambda r: F.array(r["_from"], F.date_add(r["_to"], 1)))))))
    parts = cuts.select(key, "_rows", F.posexplode("_starts").alias("_i", "_from"), "_starts").withColumn(
        "_to", F.date_sub(F.get("_starts", F.col("_i") + 1), 1)).filter(F.col("_to").isNotNull())
    lowest = F.array_min(F.transform(F.filter("_rows", lambda r: (r["_from"] <= F.col("_from")) & (r["_to"] >= F.col("_to"))),
                                     lambda r: r[value]))
    return parts.select(key, lowest.alias(value), "_from", "_to").filter(F.col(value).isNotNull())


def map_codes_at_date(events: DataFrame, date: str, key: str, maps: dict[str, DataFrame]) -> DataFrame:
    """Events mapped as of their date.

    A map row applies only when ``date`` lies inside its source code's validity range,
    ends included; NULL dates and bounds never match.  Adds the dictionary code,
    ``source_concept_id``, ``concept_id`` (one row per applicable standard target, or
    one row with NULL), ``target_domain_id`` and ``domain_id``.  Unknown keys drop.
    ``maps`` comes from :func:`dated_code_map`.
    """
    ev = events.join(maps["codes"], key, "inner")

    def dated(m: DataFrame, prefix: str, keep: list[str]) -> tuple[DataFrame, Column]:
        renamed = m.select(*[F.col(c).alias(prefix + c) for c in (key, "_from", "_to", *keep)])
        applies = ((F.col(key) == F.col(prefix + key)) & (F.col(date) >= F.col(prefix + "_from"))
                   & (F.col(date) <= F.col(prefix + "_to")))
        return renamed, applies

    targets, applies = dated(maps["targets"], "_t", ["concept_id", "target_domain_id"])
    ev = ev.join(targets, applies, "left").select(
        *events.columns, *[c for c in maps["codes"].columns if c != key],
        F.col("_tconcept_id").alias("concept_id"), F.col("_ttarget_domain_id").alias("target_domain_id"))
    sources, applies = dated(maps["sources"], "_s", ["source_concept_id"])
    ev = ev.join(sources, applies, "left").select(
        *ev.columns, F.col("_ssource_concept_id").alias("source_concept_id"))
    ev = ev.join(maps["domains"], key, "left")
    has_target = F.col("concept_id").isNotNull() & (F.col("concept_id") != 0)
    domain = F.when(has_target, F.col("target_domain_id")).otherwise(
        F.coalesce(F.col("_own_domain"), F.lit(settings.DOMAIN_DEFAULT))
    )
    return ev.withColumn("domain_id", domain).drop("_own_domain")


def _hierarchy(valid: DataFrame, relationship: DataFrame) -> DataFrame:
    """Valid 'Is a' edges (child, parent) between the concepts of ``valid``."""
    edges = relationship.filter(
        (F.col("relationship_id") == "Is a") & F.col("invalid_reason").isNull()
    ).select(F.col("concept_id_1").alias("child"), F.col("concept_id_2").alias("parent"))
    return edges.join(valid.withColumnRenamed("concept_id", "child"), "child", "left_semi").join(
        valid.withColumnRenamed("concept_id", "parent"), "parent", "left_semi")


def concept_ancestor(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Ancestor closure over valid 'Is a' edges between valid concepts, plus (c, c) for
    every valid concept, with the fewest and most edges between the two."""
    valid = concept.filter(F.col("invalid_reason").isNull()).select("concept_id")
    edges = _hierarchy(valid, relationship)
    closure = transitive_closure(edges, "child", "parent").select(
        F.col("ancestor").alias("ancestor_concept_id"),
        F.col("descendant").alias("descendant_concept_id"),
        F.col("min_levels").cast("int").alias("min_levels_of_separation"),
        F.col("max_levels").cast("int").alias("max_levels_of_separation"),
    )
    selves = valid.select(
        F.col("concept_id").alias("ancestor_concept_id"),
        F.col("concept_id").alias("descendant_concept_id"),
        F.lit(0).alias("min_levels_of_separation"),
        F.lit(0).alias("max_levels_of_separation"),
    )
    return closure.filter(F.col("ancestor_concept_id") != F.col("descendant_concept_id")).unionByName(selves)


def map_result_concepts(lookup: DataFrame, concept: DataFrame) -> DataFrame:
    """Operator, unit and qualifier lookup texts resolved to standard concepts.

    Operators by name in 'Meas Value Operator' (default 0); units by UCUM code and
    qualifiers by name in 'Meas Value' (default NULL); the lowest id wins.
    """
    cand = concept.filter((F.col("standard_concept") == "S") & F.col("invalid_reason").isNull())
    ops = cand.filter(F.col("domain_id") == settings.DOMAIN_OPERATOR).groupBy(
        F.col("concept_name").alias("text")).agg(F.min("concept_id").alias("_op"))
    units = cand.filter(F.col("vocabulary_id") == settings.VOCAB_UCUM).groupBy(
        F.col("concept_code").alias("text")).agg(F.min("concept_id").alias("_unit"))
    quals = cand.filter(F.col("domain_id") == settings.DOMAIN_VALUE).groupBy(
        F.col("concept_name").alias("text")).agg(F.min("concept_id").alias("_qual"))
    rows = lookup.filter(F.col("lookup_type_id").isin(
        settings.LOOKUP_OPERATOR, settings.LOOKUP_UNIT, settings.LOOKUP_QUALIFIER)).select(
        "lookup_type_id", "code", "text")
    joined = rows.join(ops, "text", "left").join(units, "text", "left").join(quals, "text", "left")
    t = F.col("lookup_type_id")
    concept_id = (
        F.when(t == settings.LOOKUP_OPERATOR, F.coalesce(F.col("_op"), F.lit(0)))
        .when(t == settings.LOOKUP_UNIT, F.col("_unit"))
        .otherwise(F.col("_qual"))
    )
    return joined.select("lookup_type_id", "code", "text", concept_id.cast("int").alias("concept_id"))


def unit_concepts(concept: DataFrame) -> DataFrame:
    """UCUM code -> lowest id of the valid standard UCUM concepts with that code."""
    return (
        concept.filter(
            (F.col("vocabulary_id") == settings.VOCAB_UCUM)
            & (F.col("standard_concept") == "S") & F.col("invalid_reason").isNull()
        )
        .groupBy(F.col("concept_code").alias("_unit_code"))
        .agg(F.min("concept_id").alias("unit_concept_id"))
    )


def value_concepts_by_name(concept: DataFrame) -> DataFrame:
    """Qualifier name -> lowest id of valid standard 'Meas Value' concepts with that name."""
    return (
        concept.filter(
            (F.col("standard_concept") == "S") & F.col("invalid_reason").isNull()
            & (F.col("domain_id") == settings.DOMAIN_VALUE)
        )
        .groupBy(F.col("concept_name").alias("_qual_name"))
        .agg(F.min("concept_id").alias("_qual_concept"))
    )


def ingredient_links(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """(``drug_concept_id``, ``ingredient_concept_id``): every valid concept under an
    ingredient (a standard 'Drug' concept of class 'Ingredient'), the ingredient included."""
    valid = concept.filter(F.col("invalid_reason").isNull())
    ingredients = valid.filter(
        (F.col("standard_concept") == "S") & (F.col("domain_id") == "Drug")
        & (F.col("concept_class_id") == "Ingredient")
    ).select("concept_id")
    links = descendants(_hierarchy(valid.select("concept_id"), relationship), ingredients)
    return links.select(F.col("descendant").alias("drug_concept_id"), F.col("root").alias("ingredient_concept_id"))


def rollup_to_ingredient(drug_exposure: DataFrame, links: DataFrame) -> DataFrame:
    """One row per exposure and ingredient ancestor; a drug that is an ingredient rolls
    up to itself, a combination drug gives one row per ingredient, a drug without one
    drops.  ``links`` comes from :func:`ingredient_links`.

    The end is the first of the end date, start + days supply, start + 1 day.
    """
    start = F.col("drug_exposure_start_date")
    end = F.coalesce(
        F.col("drug_exposure_end_date"),
        F.date_add(start, F.col("days_supply").cast("int")),
        F.date_add(start, 1),
    )
    return drug_exposure.filter(F.col("drug_concept_id").isNotNull()).join(links, "drug_concept_id").select(
        "drug_exposure_id", "person_id", "drug_concept_id", "ingredient_concept_id",
        "drug_type_concept_id", "drug_exposure_start_date", end.alias("drug_exposure_end_date"),
    )
