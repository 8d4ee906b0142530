"""Token ids in directly addressable codes.

Every id is split into chunks of eight bits.  The first level holds each id's lowest chunk,
the next level the second chunk of those ids that have one, and so on; a bitmap per level
says whose chunks continue, and a rank directory counts the bitmap's ones up to each block.
So small ids take little room, yet any single token is read by a few array look-ups, without
decoding a block.

On disk the codes are a Parquet table without compression, written and committed by Spark.
A row is a segment: whole documents in ascending order of id, up to about a million tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbridge.llm.words import word_tokenizer

SEGMENT_TOKENS = 1 << 20
_BLOCK = 512  # bits
SEGMENT = ("part int, segment int, before bigint, doc_ids array<bigint>, ends array<bigint>, "
           "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def encode(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        ones = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": (np.cumsum(ones) - ones).astype("<u4").tobytes()})
        rest = rest[more] >> 8
        if not len(rest):
            return levels


class Codes:
    """Reads one segment's levels."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.levels = [(np.frombuffer(x["chunks"], np.uint8), np.frombuffer(x["more"], np.uint8),
                        np.frombuffer(x["ranks"], "<u4")) for x in levels]

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The id of token ``i`` of the segment."""
        value = 0
        for level, (chunks, more, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not more[i // 8] >> i % 8 & 1:
                break
            block = i // _BLOCK
            before = np.unpackbits(more[block * _BLOCK // 8:i // 8 + 1], bitorder="little")[:i - block * _BLOCK]
            i = int(ranks[block]) + int(before.sum())
        return value

    def all(self) -> np.ndarray:
        """All ids of the segment."""
        values = np.zeros(0, np.uint32)
        for chunks, more, _ in reversed(self.levels):
            upper, values = values, chunks.astype(np.uint32)
            values[np.unpackbits(more, count=len(chunks), bitorder="little").astype(bool)] |= upper << 8
        return values


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end: int, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write them to the new folder ``folder``
    in ascending order of doc_id, each document followed by the id ``end``.

    A null or empty text is that one id.  Rows with equal or null ids follow each other.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words = TaskContext.get().partitionId(), word_tokenizer(tokenizer)
        number, before, held = 0, 0, []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate([x[1] for x in held])
            row = {"part": part, "segment": number, "before": before, "doc_ids": list(chain(*[x[0] for x in held])),
                   "ends": np.cumsum(np.concatenate([x[2] for x in held])), "levels": encode(ids)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                some = batch.slice(at, 2048)
                held.append((some["doc_id"].to_pylist(), *words.encode(some["text"], end)))
                if (tokens := sum(len(x[1]) for x in held)) >= segment_tokens:
                    yield segment()
                    number, before, held = number + 1, before + tokens, []
        if held:
            yield segment()

    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64())), ("levels", pa.list_(level))])
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(segments, SEGMENT)
     .write.option("compression", "uncompressed").option("parquet.block.size", 16 << 20).parquet(folder))


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per written document: doc_id, start (ids of all documents before it), n_tokens
    and ids_crc32, the checksum of its ids as little-endian 32-bit integers.

    The driver gets one number for each part of the files, to place the parts one after another.
    """
    files = spark.read.schema(SEGMENT).parquet(folder)
    sizes = files.groupBy("part").agg(F.max(F.col("before") + F.coalesce(F.element_at("ends", -1), F.lit(0))).alias("n")).collect()
    offsets, total = [], 0
    for part, n in sorted(map(tuple, sizes)):
        offsets.append((part, total))
        total += n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = memoryview(Codes(row["levels"]).all().astype("<u4")).cast("B")
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + starts), pa.array(ends - starts),
                    pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = F.broadcast(spark.createDataFrame(offsets, "part int, offset bigint"))
    return (files.join(parts, "part").select((F.col("before") + F.col("offset")).alias("start"), "doc_ids", "ends", "levels")
            .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
