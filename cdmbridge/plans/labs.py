"""Laboratory results from test records (one row per test, the layout of its values
given by the entity row of its record type).

* Numeric layout (entities with 7 or 8 fields): slot 1 the operator (lookup type 56),
  slot 2 the value, slot 3 the unit (83), slot 4 the qualifier (85), slots 5 and 6
  the reference range.
* Qualitative layout (entities with 4 fields): slot 1 the qualifier (85), slots 2
  and 3 the reference range; no operator, unit or value.

A coded slot must have its lookup row, or the result drops; code '0' means "not
entered" and reads as ''.  A gestational-age test (type 284) with no unit and a
value other than '0' is in weeks.  Everything is decided in one scan of the test
records: the layout picks each row's coded slots, and each lookup is joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.functions import parse_decimal

LAB_COLUMNS = [
    "patid", "eventdate", "consid", "staffid", "read_code", "medcode", "read_description", "map_value",
    "enttype", "enttype_desc", "data_fields", "operator", "value_as_number", "unit", "value_as_concept_id",
    "range_low", "range_high",
]
NUMERIC_FIELDS = (7, 8)
QUALITATIVE_FIELDS = (4,)
GESTATION_TYPE = 284


def _lookup(lookup: DataFrame, type_id: int, name: str) -> DataFrame:
    return lookup.filter(F.col("lookup_type_id") == type_id).select(
        F.col("code").cast("string").alias(f"_{name}_code"), F.col("text").alias(f"_{name}_text"))


def _shown(code: Column, text: Column) -> Column:
    return F.when(code != "0", text).otherwise(F.lit(""))


def decode_labs(test: DataFrame, entity: DataFrame, medical: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every decodable test record of either layout, in the 17-column lab layout,
    with ``layout`` ('numeric' or 'qualitative')."""
    layouts = entity.filter(F.col("data_fields").isin(*NUMERIC_FIELDS, *QUALITATIVE_FIELDS)).select(
        "enttype", F.col("description").alias("enttype_desc"), "data_fields")
    reads = medical.select("medcode", "read_code", F.col("desc").alias("read_description"))
    rows = test.drop("data_fields").join(layouts, "enttype").join(reads, "medcode")
    numeric = F.col("data_fields").isin(*NUMERIC_FIELDS)
    rows = rows.select(
        "*", F.when(numeric, F.col("data1")).alias("_op_key"), F.when(numeric, F.col("data3")).alias("_unit_key"),
        F.when(numeric, F.col("data4")).otherwise(F.col("data1")).alias("_qual_key"))
    rows = (rows.join(_lookup(lookup, settings.LOOKUP_OPERATOR, "op"), F.col("_op_key") == F.col("_op_code"), "left")
            .join(_lookup(lookup, settings.LOOKUP_UNIT, "unit"), F.col("_unit_key") == F.col("_unit_code"), "left")
            .join(_lookup(lookup, settings.LOOKUP_QUALIFIER, "qual"), F.col("_qual_key") == F.col("_qual_code"),
                  "left"))
    found = F.col("_qual_code").isNotNull() & (
        ~numeric | (F.col("_op_code").isNotNull() & F.col("_unit_code").isNotNull()))
    gestation_weeks = ((F.col("enttype") == GESTATION_TYPE) & F.col("data2").isNotNull()
                       & (F.col("data2") != "0"))
    unit = (F.when(F.col("data3") != "0", F.col("_unit_text"))
            .when(gestation_weeks, F.lit("week")).otherwise(F.lit("")))
    return rows.filter(found).select(
        "patid", "eventdate", "consid", "staffid", "read_code", "medcode", "read_description",
        F.concat(F.col("enttype").cast("string"), F.lit("-"), F.col("enttype_desc")).alias("map_value"),
        "enttype", "enttype_desc", "data_fields",
        F.when(numeric, _shown(F.col("data1"), F.col("_op_text"))).otherwise(F.lit("")).alias("operator"),
        F.when(numeric, F.col("data2")).alias("value_as_number"),
        F.when(numeric, unit).otherwise(F.lit("")).alias("unit"),
        _shown(F.col("_qual_key"), F.col("_qual_text")).alias("value_as_concept_id"),
        F.when(numeric, F.col("data5")).otherwise(F.col("data2")).alias("range_low"),
        F.when(numeric, F.col("data6")).otherwise(F.col("data3")).alias("range_high"),
        F.when(numeric, F.lit("numeric")).otherwise(F.lit("qualitative")).alias("layout"),
    )


def with_decodable(test: DataFrame, entity: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """The test records, each once, with a column ``name``: whether :func:`decode_labs` gives a result
    for it when its medcode is known."""
    layouts = entity.groupBy("enttype").agg(
        F.max(F.col("data_fields").isin(*NUMERIC_FIELDS)).alias("_numeric"), F.max(F.col("data_fields").isin(*QUALITATIVE_FIELDS)).alias("_short"))
    rows = test.join(layouts, "enttype", "left")
    roles = {"_op": (settings.LOOKUP_OPERATOR, "data1"), "_unit": (settings.LOOKUP_UNIT, "data3"),
             "_qual": (settings.LOOKUP_QUALIFIER, "data4"), "_first": (settings.LOOKUP_QUALIFIER, "data1")}
    for role, (type_id, slot) in roles.items():
        codes = lookup.filter(F.col("lookup_type_id") == type_id).select(F.col("code").cast("string").alias(slot)).distinct()
        rows = rows.join(codes.withColumn(role, F.lit(True)), slot, "left")
    found = (F.col("_numeric") & F.col("_op") & F.col("_unit") & F.col("_qual")) | (F.col("_short") & F.col("_first"))
    return rows.select(*test.columns, F.coalesce(found, F.lit(False)).alias(name))


def decode_numeric_labs(test: DataFrame, entity: DataFrame, medical: DataFrame, lookup: DataFrame) -> DataFrame:
    """Test records of the numeric layout: operator, value, unit, qualifier, range."""
    return decode_labs(test, entity, medical, lookup).filter(F.col("layout") == "numeric").select(*LAB_COLUMNS)


def decode_qualitative_labs(test: DataFrame, entity: DataFrame, medical: DataFrame, lookup: DataFrame) -> DataFrame:
    """Test records of the qualitative layout: qualifier and range."""
    return decode_labs(test, entity, medical, lookup).filter(F.col("layout") == "qualitative").select(*LAB_COLUMNS)


def range_flags(decoded: DataFrame, targets: DataFrame) -> DataFrame:
    """The distinct results of :func:`decode_labs` as numbers, each with the standard concept
    of its test and whether its value is below, within or above the normal range.

    ``targets`` holds the standard targets of the test codes (source_code,
    target_concept_id); a test with two gives two rows, one without has no concept.
    """
    value, low, high = F.col("value"), F.col("range_low"), F.col("range_high")
    flag = (F.when(value < low, "low").when(value > high, "high")
            .when(value.isNotNull() & low.isNotNull() & high.isNotNull(), "normal"))
    concepts = targets.select(F.col("source_code").alias("map_value"), F.col("target_concept_id").alias("concept_id")).distinct()
    return decoded.join(concepts, "map_value", "left").select(
        "patid", "eventdate", "consid", "staffid", "enttype", "read_code", "concept_id", "operator",
        parse_decimal("value_as_number").alias("value"), "unit", F.col("value_as_concept_id").alias("qualifier"),
        parse_decimal("range_low").alias("range_low"), parse_decimal("range_high").alias("range_high"),
    ).distinct().withColumn("flag", flag)


def lab_results(test: DataFrame, entity: DataFrame, medical: DataFrame, lookup: DataFrame) -> DataFrame:
    """The distinct decoded results of both layouts.  ``value_as_concept_id`` holds
    the qualifier text; it is resolved to a concept when results enter the stem."""
    return decode_labs(test, entity, medical, lookup).select(*LAB_COLUMNS).distinct()
