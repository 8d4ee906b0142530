"""Dense row ids 1..N in person order, computed without a single-partition window.

A global ``row_number()`` runs in one task.  Instead the rows are sorted globally,
which Spark does by range-partitioning on the whole sort key: a person with a third
of all rows is spread over many partitions, because the key goes on past the person
into the order columns and the rest of the row.  The sorted rows are stored as Parquet (under
``spark.checkpoint.dir``) with their partition and position, which take a fraction of the room of a
checkpoint.  Then:

1. each partition's row count is collected: one number per partition, so the
   driver holds as many numbers as there are partitions, whatever the data size;
2. a row's id is its partition's offset (the sum of the counts before it) plus its
   position inside the partition, both stored as ``monotonically_increasing_id``.

That is one sort, one narrow count and one narrow projection.  The ids equal
``row_number() OVER (ORDER BY person, order..., every other column NULLS LAST)``, and a
lost executor cannot change them: they are read from the stored rows.

A person's previous row is the row before in the sorted order.  Only a partition's first
row needs to know more: the last person of the partition before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cdmbridge.operators.storage import stored

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position in the low 33 bits


def _sort_key(df: DataFrame, person: str, order: list[str]) -> list[Column]:
    rest = [c for c in df.columns if c not in (person, *order)]
    return [F.col(c).asc_nulls_last() for c in (person, *order, *rest)]


def assign_ids(
    df: DataFrame,
    person: str,
    order: list[str] | None = None,
    id_col: str = "id",
    previous_col: str | None = None,
    distinct: bool = False,
    key: list[Column] | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Add ``id_col`` (first column): distinct ids 1..N in the order of ``person``,
    then ``order``, then every other column.

    ``previous_col`` adds the id of the same person's previous row (NULL for the
    person's first row).

    ``distinct`` numbers the distinct rows.  Copies are combined map-side before
    their shuffle, so even a group of copies holding a large share of the rows costs
    each task one row.

    ``key`` is the whole order, instead of ``order`` and the other columns.  Rows that already
    come in this order aren't sorted again.

    ``only`` names the rows to return.  The others are numbered too, but nothing else of them is stored.
    """
    order = list(order or [])
    columns = df.columns
    if distinct:
        df = df.distinct()
    ordered = df.orderBy(*(key or _sort_key(df, person, order))).withColumn("_row", F.monotonically_increasing_id())
    if only is not None:
        ordered = ordered.select("_row", F.when(only, F.struct(*columns)).alias("_values"))
    ordered = stored(ordered if previous_col is None else _with_repeats(ordered, person), "ordered-rows")
    part, position = F.shiftright("_row", _POSITION_BITS).cast("int"), F.col("_row").bitwiseAND((1 << _POSITION_BITS) - 1)
    ends = [F.lit(None)] * 2 if previous_col is None else [by(F.struct(person), "_row") for by in (F.min_by, F.max_by)]
    counts = {p: (n, first, last) for p, n, first, last in ordered.groupBy(part).agg(F.count(F.lit(1)), *ends).collect()}
    offsets, follows, total, before = [], [], 0, None
    for p in range(max(counts, default=-1) + 1):
        n, first, last = counts.get(p, (0, None, before))
        offsets.append(total)
        follows.append(int(total > 0 and first == before))
        total, before = total + n, last
    new_id = _number(offsets, part) + position + 1
    if only is not None:
        return ordered.filter(F.col("_values").isNotNull()).select(new_id.alias(id_col), "_values.*")
    if previous_col is None:
        return ordered.select(new_id.alias(id_col), *columns)
    same = F.when(position == 0, _number(follows, part) == 1).otherwise(F.col("_same"))
    return ordered.select(new_id.alias(id_col), *columns, F.when(same, new_id - 1).alias(previous_col))


def _number(numbers: list[int], part: Column) -> Column:
    """The number of a row's partition.  One text, which the optimizer turns into an array, however
    many partitions there are."""
    return F.element_at(F.split(F.lit(",".join(map(str, numbers)) or "0"), ",").cast("array<bigint>"), part + 1)


def _with_repeats(ordered: DataFrame, person: str) -> DataFrame:
    """Add ``_same``: whether the row before in the same partition has the same person."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            people = batch[person]
            above = pa.concat_arrays([people.slice(0, 1) if last is None else last, people.slice(0, len(people) - 1)])
            same = pc.or_(pc.fill_null(pc.equal(people, above), False), pc.and_(people.is_null(), above.is_null()))
            last = people.slice(len(people) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, same], [*batch.schema.names, "_same"])

    return ordered.mapInArrow(compare, StructType([*ordered.schema.fields, StructField("_same", BooleanType())]))
