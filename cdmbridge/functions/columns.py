"""Small column expressions.  All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

DECIMAL = DecimalType(28, 8)


def null(data_type: DataType | str) -> Column:
    """A typed NULL."""
    return F.lit(None).cast(data_type)


def as_text(col: Column | str) -> Column:
    """A number as its decimal text, so that codes compare as the extract writes them."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def practice_of(col: Column | str) -> Column:
    """The practice id held in the last five digits of a patient or staff id."""
    c = F.col(col) if isinstance(col, str) else col
    return (c % 100000).cast("bigint")


def midnight(col: Column | str) -> Column:
    """A date as a timestamp without zone at midnight."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp_ntz")


def parse_decimal(col: Column | str) -> Column:
    """Text as ``decimal(28,8)``; outer blanks are ignored and anything else is NULL.

    Casting to decimal (not double) rejects texts such as ``'1d'`` and ``'NaN'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast(DECIMAL)
