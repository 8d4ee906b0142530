"""Long vectors of counts that every task has one of, added up along a tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 16  # places of a vector in one row
_FAN = 16  # vectors added at once
VECTORS = "node int, slice int, counts binary"
_SCHEMA = pa.schema([("node", pa.int32()), ("slice", pa.int32()), ("counts", pa.binary())])


def sliced(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's vector as rows of ``VECTORS``, without slices that are all zero."""
    node = TaskContext.get().partitionId()
    rows = np.append(total, np.zeros(-len(total) % SLICE, np.int64)).astype("<i8").reshape(-1, SLICE)
    for i in np.flatnonzero(rows.any(axis=1)).tolist():
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.int32()), pa.array([i], pa.int32()), pa.array([rows[i].tobytes()])], schema=_SCHEMA)


def summed(vectors: DataFrame, nodes: int) -> DataFrame:
    """One row for each slice of the sum of ``nodes`` tasks' vectors, a few of them added at a time."""
    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v.as_py(), "<i8") for v in table["counts"]], axis=0)
        return pa.table({"node": [key[0].as_py()], "slice": [key[1].as_py()], "counts": [total.tobytes()]}, _SCHEMA)

    while nodes > 1:
        nodes = -(-nodes // _FAN)
        vectors = (vectors.withColumn("node", F.floor(F.col("node") / _FAN).cast("int"))
                   .groupBy("node", "slice").applyInArrow(add, VECTORS))
    return vectors
