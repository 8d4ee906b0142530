"""Removing passages that repeat across documents.

Every text is cut into parts: after each sentence, and within it after the word with the least
hash of any ``WINDOW`` consecutive words.  So equal passages are cut at equal places, whatever
stands around them, and no part is longer than ``WINDOW`` words.  The shortest runs of parts with
at least ``WORDS`` words are hashed, from each part on and up to each part.  Runs with equal
hashes are compared over the whole corpus.  The first one, by document id and place, stays; every
part that another one covers is removed.

Thus every repeated passage of fifty words or more is found.  What can be left of it are fewer than
``WINDOW`` words at either end, where it begins or ends within a sentence.  Repeats of fewer than
``WORDS`` words stay.

Hashes are dealt out in buckets.  Of equal runs in one batch of texts only the first is compared
with other batches, so a very common passage doesn't fill its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WORDS = 20
WINDOW = 7  # words
_BUCKET_TEXTS = 10_000  # on average, so that a bucket fits in memory
_BLANK = np.array([chr(c).isspace() for c in range(0x3002)])
#: What is kept of a run; ``text`` is its text's hash, and ``named`` is false without a document id.
_RUN = {"hash": "<u8", "named": "?", "doc_id": "<i8", "text": "<i8", "start": "<i4", "end": "<i4"}


def _cut(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' hashes, the parts' edges counted in words, and the same edges in code points."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    blank = np.concatenate([[True], _BLANK[np.minimum(chars, len(_BLANK) - 1)], [True]])
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    n = len(starts)
    if not n:
        return np.zeros(0, "<u8"), np.array([0, 0]), np.array([0, len(text)])
    words = " ".join(text.lower().split()).encode("utf-8", "surrogatepass").split(b" ")
    hashes = np.array([xxhash.xxh64_intdigest(w, 0) for w in words], "<u8")
    line = np.searchsorted(np.flatnonzero(chars == ord("\n")), starts)
    last = np.isin(chars[ends - 1], [ord(c) for c in ".!?"])
    last[:-1] |= line[1:] > line[:-1]
    edge = np.zeros(n + 1, bool)
    edge[1:] = last
    if n >= WINDOW:
        sentence = np.cumsum(edge[:-1])
        whole = np.flatnonzero(sentence[WINDOW - 1:] == sentence[:n - WINDOW + 1])
        windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[whole, ::-1]
        edge[whole + WINDOW - windows.argmin(axis=1)] = True
    edge[[0, n]] = True
    edges = np.flatnonzero(edge)
    return hashes, edges, np.concatenate([[0], starts[edges[1:-1]], [len(text)]])


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each part, blanks after it included; they cover the text."""
    at = _cut(text)[2].tolist()
    return [*zip(at, at[1:], strict=False)]


def runs(text: str, least_words: int = WORDS) -> Iterator[tuple[int, int, int]]:
    """(hash, start, end) of every run of parts, by start; upper case and blanks don't count."""
    hashes, edges, at = _cut(text)
    ends = np.searchsorted(edges, edges + least_words)
    first = np.flatnonzero(ends < len(edges))
    ends = ends[first]
    other = np.setdiff1d(np.flatnonzero(edges >= least_words), ends)
    first = np.concatenate([first, np.searchsorted(edges, edges[other] - least_words, "right") - 1])
    ends = np.concatenate([ends, other])
    order = np.lexsort((ends, first))
    first, ends, data = first[order], ends[order], hashes.tobytes()
    for i, j, a, b in zip((8 * edges[first]).tolist(), (8 * edges[ends]).tolist(), at[first].tolist(), at[ends].tolist(), strict=True):
        yield xxhash.xxh64_intdigest(data[i:j], 0), a, b


def _later(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which rows aren't the first of their hash, and which say nothing new: those and equal rows."""
    order = np.argsort(rows["hash"], kind="stable")
    same = rows["hash"][order][1:] == rows["hash"][order][:-1]
    shared = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    by = [rows[c][shared] for c in ("hash", "named", "doc_id", "text", "start")]
    order = np.lexsort(by[::-1])
    by = [c[order] for c in by]
    new = np.ones(len(order), bool)
    new[1:] = by[0][1:] != by[0][:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later, extra = np.zeros(len(rows["hash"]), bool), np.zeros(len(rows["hash"]), bool)
    later[shared[order]] = np.any([c != c[first] for c in by[1:]], axis=0)
    extra[shared[order]] = ~new
    return later, extra


def _dealt(buckets: int):
    """Runs by bucket; those known to be repeats have a bucket below 0."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch["text"].to_pylist(), batch["doc_id"]
            named, ids = np.asarray(ids.is_valid()), np.asarray(ids.fill_null(0))
            found = [np.array([*runs(t)], "u8,i4,i4") if t else np.zeros(0, "u8,i4,i4") for t in texts]
            row, every = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate([*found, np.zeros(0, "u8,i4,i4")])
            rows = {"hash": every["f0"], "named": named[row], "doc_id": ids[row], "text": np.asarray(batch["key"].fill_null(0))[row], "start": every["f1"], "end": every["f2"]}
            later, extra = _later(rows)
            bucket = np.where(later, -1 - int(rows["hash"][:1].sum()) % buckets, (rows["hash"] % np.uint64(buckets)).astype(np.int64))
            order = np.argsort(bucket, kind="stable")
            order = order[(later | ~extra)[order]]
            names, at = np.unique(bucket[order], return_index=True)
            parts = np.split(order, at[1:])[:len(names)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), *[pa.array([rows[c][p].astype(t).tobytes() for p in parts], pa.binary()) for c, t in _RUN.items()]],
                                             ["bucket", *_RUN])

    return deal


def _repeats(key: tuple, table: pa.Table) -> pa.Table:
    rows = {c: np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in _RUN.items()}
    at = slice(None) if key[0].as_py() < 0 else _later(rows)[0]
    return pa.table({"doc_id": pa.array(rows["doc_id"][at], pa.int64(), mask=~rows["named"][at]), **{c: rows[c][at] for c in ("text", "start", "end")}})


def _later_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text, start, end) of every run that isn't the first of its kind; ``text`` is the text's hash."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.count() // _BUCKET_TEXTS)
    dealt = rows.withColumn("key", F.xxhash64("text")).mapInArrow(_dealt(buckets), "bucket bigint, " + ", ".join(f"{c} binary" for c in _RUN))
    return dealt.groupBy("bucket").applyInArrow(_repeats, "doc_id bigint, text bigint, start int, end int")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end) of every run in ``docs`` (doc_id, text) that isn't the first of its
    kind, in code points.  A null text has none."""
    return _later_runs(docs).select("doc_id", "start", "end")


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the spans, which may overlap."""
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at:max(at, start)])
        at = max(at, end)
    return "".join([*kept, text[at:]])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([t if t is None else cut(t, [(x["start"], x["end"]) for x in s]) for t, s in zip(texts, spans, strict=True)], dtype=object)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text): what is left of its text, and the ``removed`` runs,
    an empty list where the text is unchanged.

    Rows with the same doc_id and text count as one, also without a doc_id: none is a repeat of the other.
    """
    spans = _later_runs(docs).groupBy("doc_id", "text").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))
    rows, spans = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).alias("d"), spans.alias("s")
    found = rows.join(spans, F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.key") == F.col("s.text")), "left")
    removed = F.coalesce("removed", F.array().cast("array<struct<start:int,end:int>>"))
    return found.select("d.doc_id", F.col("d.text").alias("text"), removed.alias("removed")).withColumn("text", _without("text", "removed"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one (or itself), and the removed runs."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
