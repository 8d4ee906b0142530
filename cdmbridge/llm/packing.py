"""Packing documents into training sequences of fixed length.

Documents longer than a sequence are cut; the pieces are then put together so that as few
sequences as possible are needed.  The pieces are dealt into groups of bounded size, and each
group is packed by best-fit decreasing: longest piece first, into the fullest sequence that
still has room.  A lower bound from dual feasible functions then tells how many sequences the
group needs at least.  Where best fit met the bound, only the emptiest sequence is opened again;
where it left a gap, all sequences with room are.  The documents of the opened sequences are
dealt anew into fewer groups, and so on until one group holds what is left.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbridge.llm.storage import stored
from cdmbridge.llm.words import word_tokenizer

GROUP = 50_000  # pieces packed together
ROUNDS = 10  # at most; every round opens only sequences with room
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"


def cut(docs: DataFrame, tokenizer: str, end: int, capacity: int) -> DataFrame:
    """The documents (doc_id, text) as pieces of at most ``capacity`` tokens, with each piece's
    ids and their checksum; every document ends with the id ``end``.  A null text is an empty one."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                some = batch.slice(at, 2048)
                ids, sizes = words.encode(some["text"], end)
                data, counts = memoryview(ids.astype("<u4")).cast("B"), -(-sizes // capacity)
                number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                start = number * capacity
                length = np.minimum(np.repeat(sizes, counts) - start, capacity)
                first = np.repeat(np.cumsum(sizes) - sizes, counts) + start
                yield pa.RecordBatch.from_arrays([
                    some["doc_id"].take(pa.array(np.repeat(np.arange(len(sizes)), counts))), pa.array(number, pa.int32()),
                    pa.array(start), pa.array(length),
                    pa.array([zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(first, length, strict=True)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))),
                ], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(pieces, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence and its offset there; ``lengths`` in descending order."""
    open_by_room: defaultdict[int, list[int]] = defaultdict(list)
    rooms, used = 0, 0  # a bit for every size of room that some sequence has
    sequence, offset = [], []
    for length in lengths.tolist():
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            at, room, used = used, capacity, used + 1
        sequence.append(at)
        offset.append(capacity - room)
        if room := room - length:
            open_by_room[room].append(at)
            rooms |= 1 << room
    return np.array(sequence, np.int64), np.array(offset, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs.  For each limit up to half a sequence: pieces longer
    than the rest of a sequence need one each, pieces shorter than the limit are left out, and
    the others fill at least their sum."""
    count = np.bincount(lengths, minlength=capacity + 1)
    many, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    limit = np.arange(1, capacity // 2 + 1)
    alone = many[-1] - many[capacity - limit]
    return int((alone + -(-(total[capacity - limit] - total[limit - 1]) // capacity)).max(initial=-(-total[-1] // capacity)))


def _packer(capacity: int, turn: int, last: bool):
    """Packs one group; ``last``: every sequence stays closed."""
    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "_row"], ascending=[False, True], ignore_index=True)
        lengths = rows["length"].to_numpy()
        at, offset = best_fit(lengths, capacity)
        filled = np.bincount(at, lengths).astype(np.int64)
        closed = np.ones(len(filled), bool)
        if not last and len(filled) == lower_bound(lengths, capacity):
            closed[filled.argmin()] = False
        elif not last:
            closed = filled == capacity
        return rows.assign(sequence_id=(turn << 56) + rows["_group"] * (1 << 24) + at, offset=offset, _closed=closed[at])

    return place


def pack(pieces: DataFrame, capacity: int, group: int = GROUP) -> DataFrame:
    """``pieces`` (with a column ``length`` from 1 to ``capacity``) with their sequence_id and
    the offset there.  Other columns are kept."""
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(*columns, F.monotonically_increasing_id().alias("_row")), "pieces")
    done = [rows.filter(F.col("length") >= capacity).select(*columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))]
    waiting = rows.filter(F.col("length") < capacity)
    for turn in range(ROUNDS):
        count = waiting.count()
        if not count:
            break
        groups = -(-count // group)
        last = groups == 1 or turn == ROUNDS - 1
        schema = waiting.withColumns({"_group": F.lit(0).cast("bigint"), "sequence_id": F.lit(0).cast("bigint"),
                                      "offset": F.lit(0).cast("bigint"), "_closed": F.lit(True)}).schema
        dealt = waiting.withColumn("_group", F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(groups)).cast("bigint"))
        placed = stored(dealt.groupBy("_group").applyInPandas(_packer(capacity, turn, last), schema), "packed")
        done.append(placed.filter("_closed").select(*columns, "sequence_id", "offset"))
        waiting = placed.filter("not _closed").select(*columns, "_row")
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 0, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """The packed sequences: a row for every piece of every document (doc_id, text), with its
    sequence, its offset there and its token ids.

    Only lengths take part in the packing; the ids wait in a table and are joined to their places.
    Without ``with_ids`` they are left out, for use where places and checksums are enough.
    """
    if not with_ids:
        return pack(cut(docs, tokenizer, end, capacity).drop("ids"), capacity)
    pieces = stored(cut(docs, tokenizer, end, capacity).withColumn("_piece", F.monotonically_increasing_id()), "pieces-with-ids")
    return pack(pieces.drop("ids"), capacity).join(pieces.select("_piece", "ids"), "_piece").drop("_piece")
