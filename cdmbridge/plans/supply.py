"""Prescription lengths.

The extract states a length for most prescriptions.  For the rest, a length is
learned from the prescriptions that state one: per (product, dosage, quantity, packs)
and per product, the most frequent stated length.  Only prescriptions without a
usable length are joined to the learned tables; the others pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.operators import most_frequent

DECODE_KEYS = ["prodcode", "dosageid", "qty", "numpacks"]


def _stated(therapy: DataFrame) -> DataFrame:
    return therapy.filter(F.col("numdays").between(1, settings.MAX_DAYS_SUPPLY))


def decode_key(df: DataFrame) -> DataFrame:
    """The learning key of a prescription: NULL dosage reads as '', NULL or negative
    quantity as 0, NULL pack count as 0."""
    return df.select(
        "*",
        F.coalesce(F.col("dosageid"), F.lit("")).alias("_dosage"),
        F.when(F.col("qty").isNull() | (F.col("qty") < 0), F.lit(0.0)).otherwise(F.col("qty")).alias("_qty"),
        F.coalesce(F.col("numpacks"), F.lit(0)).alias("_packs"),
    )


def daysupply_modes(therapy: DataFrame) -> DataFrame:
    """Per product: the most frequent stated length (ties: the shortest)."""
    return most_frequent(_stated(therapy).select("prodcode", "numdays"), ["prodcode"], "numdays")


def daysupply_decodes(therapy: DataFrame) -> DataFrame:
    """Per (product, dosage, quantity, packs): the most frequent stated length."""
    keyed = decode_key(_stated(therapy)).select(
        "prodcode", F.col("_dosage").alias("dosageid"), F.col("_qty").alias("qty"),
        F.col("_packs").alias("numpacks"), "numdays")
    return most_frequent(keyed, DECODE_KEYS, "numdays")


def _usable(numdays: Column) -> Column:
    """A stated length is used unless NULL, 0 or over the maximum; negatives pass."""
    return F.coalesce(numdays.isNotNull() & (numdays != 0) & (numdays <= settings.MAX_DAYS_SUPPLY), F.lit(False))


def impute_days_supply(therapy: DataFrame, decodes: DataFrame, modes: DataFrame) -> DataFrame:
    """Every prescription with ``days_supply`` and ``end_date`` = start + days.

    The length is the first of: the stated length if usable, the learned decode, the
    product's mode, 1 day.
    """
    usable = _usable(F.col("numdays"))
    stated = therapy.filter(usable).withColumn("days_supply", F.col("numdays"))
    rest = decode_key(therapy.filter(~usable))
    dec = decodes.select(F.col("prodcode").alias("_p"), F.col("dosageid").alias("_d"),
                         F.col("qty").alias("_q"), F.col("numpacks").alias("_n"),
                         F.col("numdays").alias("_decoded"))
    rest = rest.join(
        dec, (F.col("prodcode") == F.col("_p")) & (F.col("_dosage") == F.col("_d"))
        & (F.col("_qty") == F.col("_q")) & (F.col("_packs") == F.col("_n")), "left")
    rest = rest.join(modes.select("prodcode", F.col("numdays").alias("_mode")), "prodcode", "left")
    rest = rest.withColumn("days_supply", F.coalesce("_decoded", "_mode", F.lit(1))).select(*stated.columns)
    both = stated.unionByName(rest)
    return both.withColumn("days_supply", F.col("days_supply").cast("int")).withColumn(
        "end_date", F.date_add(F.col("eventdate"), F.col("days_supply")))
