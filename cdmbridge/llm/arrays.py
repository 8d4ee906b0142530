"""Column helpers for arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 512


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often (or inside
    whatever lambda) ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sum(numbers: Column) -> Column:
    """The running totals of an array of bigint.  Appending to an array copies it, so the
    sums are made in blocks of fixed length, which are then shifted by the totals before them."""
    def sums(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<bigint>"),
                           lambda acc, x: F.concat(acc, F.array(F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0)) + x)))

    def shifted(blocks: Column) -> Column:
        return bind(sums(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1))),
                    lambda totals: F.flatten(F.transform(blocks, lambda b, i: F.transform(
                        b, lambda x: x + F.coalesce(F.get(totals, i - 1), F.lit(0))))))

    return bind(numbers, lambda a: F.when(F.size(a) == 0, a).otherwise(bind(
        F.transform(F.sequence(F.lit(0), F.ceil(F.size(a) / _BLOCK).cast("int") - 1),
                    lambda b: sums(F.slice(a, b * _BLOCK + 1, F.lit(_BLOCK)))), shifted)))
