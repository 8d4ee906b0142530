"""Lookup tables derived from dictionaries, made once and broadcast when proven small.

A code map is built by joining a code dictionary to the vocabulary.  Its size is set
by the dictionaries, not by the number of events, but the optimizer can only guess it
from the plan.  Making it once gives its exact size: under the bounds, the
table is broadcast, so the large event table is joined without a shuffle and a code
that holds a large share of the events cannot skew a task; over them, Spark's
shuffle joins (with adaptive skew handling) are used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 512 << 20
_ROW_BYTES = 64  # of a row's fixed-size values, at most about


def small_table(df: DataFrame, max_rows: int, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``df`` made once and measured; marked for broadcast when it has at most
    ``max_rows`` rows and ``max_bytes`` bytes.

    It is checkpointed, so it takes no memory between uses and survives lost executors.
    """
    kept = df.checkpoint()
    texts = [F.coalesce(F.octet_length(f"`{c}`"), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    width = sum(texts, F.lit(_ROW_BYTES))
    rows, size = kept.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(kept) if rows <= max_rows and size <= max_bytes else kept
