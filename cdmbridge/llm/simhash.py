"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has a bit set where over half of its shingles' hashes have it set, so
texts that share most shingles differ in few bits.  Every pair of different fingerprints
within the radius is found, by exact comparison:

1. Equal fingerprints are one row from the start, whatever the number of copies.
2. Fingerprints that differ in at most ``radius`` bits agree in at least one of
   ``radius + 1`` blocks of bits.  Only those that share a block are compared.
3. Those that share a block form tiles of bounded size.  A group larger than a tile is cut
   by population count, then by hash, and tiles are compared in pairs; pairs whose population
   counts differ by more than the radius can't hold a link and are skipped.
4. Within tiles, numpy compares by exclusive-or and bit counts.  Of all links it returns a
   spanning forest: enough to connect what is linked, and never more than the rows compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbridge.llm.graph import components
from cdmbridge.llm.storage import stored

SHINGLE_WORDS = 3
RADIUS = 2
TILE = 2048
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint, as a signed integer, of a text's runs of ``shingle_words``
    words, repeats included; A-Z count as a-z.  A shorter text is a single run; no words: 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    shingles = map(b" ".join, zip(*runs, strict=False))
    counts, n = np.zeros(64, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, _HASHES_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A bigint column of fingerprints."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def forest(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected by pairs within ``radius`` bits: one for each
    fingerprint but the first of each component.  Sorted by population count, a fingerprint
    is compared only with those not yet reached whose counts are within the radius."""
    weight = np.bitwise_count(prints)
    order = np.argsort(weight, kind="stable")
    prints, weight = prints[order], weight[order].astype(np.int64)
    low, high = np.searchsorted(weight, weight - radius), np.searchsorted(weight, weight + radius, "right")
    free = np.ones(len(prints), bool)
    a, b = [], []
    for root in range(len(prints)):
        if not free[root]:
            continue
        free[root] = False
        waiting = [root]
        while waiting:
            i = waiting.pop()
            near = np.flatnonzero(free[low[i]:high[i]]) + low[i]
            near = near[np.bitwise_count(prints[near] ^ prints[i]) <= radius]
            free[near] = False
            waiting += near.tolist()
            a += [i] * len(near)
            b += near.tolist()
    return prints[a], prints[b]


def _compare(radius: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [forest(np.asarray(tile, "<i8").view("<u8"), radius) for tile in batch["tile"]]
            yield pd.DataFrame({"a": np.concatenate([f[0] for f in found] or [[]]).astype("<u8").view("<i8"),
                                "b": np.concatenate([f[1] for f in found] or [[]]).astype("<u8").view("<i8")})

    return compare


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``fp`` wherever pairs
    within ``radius`` bits do."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(*[F.shiftrightunsigned(F.shiftleft("fp", 64 - high), 64 - high + low)
                       for low, high in zip(edges, edges[1:], strict=False)])
    cells = prints.select("fp", F.posexplode(blocks).alias("block", "value"))
    sizes = cells.groupBy("block", "value").count().filter("count > 1")
    shared = cells.join(sizes, ["block", "value"])
    together = (shared.filter(F.col("count") <= tile).groupBy("block", "value")
                .agg(F.collect_list("fp").alias("tile")).select("tile"))
    large = shared.filter(F.col("count") > tile).select(
        "block", "value", "fp", F.bit_count("fp").alias("weight"),
        F.pmod(F.xxhash64("fp"), F.ceil(F.col("count") / tile)).alias("part"))
    tiles = large.groupBy("block", "value", "weight", "part").agg(F.collect_list("fp").alias("tile"))
    left, right = tiles.alias("l"), tiles.alias("r")
    pairs = left.join(right, (F.col("l.block") == F.col("r.block")) & (F.col("l.value") == F.col("r.value"))
                      & F.col("r.weight").between(F.col("l.weight"), F.col("l.weight") + radius)
                      & ((F.col("r.weight") > F.col("l.weight")) | (F.col("r.part") >= F.col("l.part"))))
    pairs = pairs.select(F.array_distinct(F.concat("l.tile", "r.tile")).alias("tile"))
    return together.unionByName(pairs).mapInPandas(_compare(radius), "a bigint, b bigint")


def groups(texts: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp, component) for the rows (id, text): the component is the least id that a
    chain of links reaches.

    A null or empty text has the fingerprint 0, linked like any other.  Repeated rows give
    repeated results; a null id is never a component's id unless all its ids are null.
    """
    rows = stored(texts.select("id", fingerprints(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    first = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    linked = components(near_links(first, radius)).select(F.col("node").alias("fp"), F.col("component").alias("root"))
    merged = first.join(linked, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    roots = merged.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(merged.join(roots, "root").select("fp", "component"), "fp").select("id", "fp", "component")


def keep_one(docs: DataFrame, text: str = "text", radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near-duplicates, with its columns unchanged.

    Rows are told apart by a hash of their columns, so ids may be null or repeated; of
    equal rows one stays.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    key = F.struct(F.xxhash64(*columns), F.hash(*columns))
    groups_ = groups(docs.select(key.alias("id"), F.col(text).alias("text")), radius, shingle_words)
    chosen = groups_.select(F.col("component").alias("id")).distinct()
    fields = F.struct(*columns).alias("row")
    kept = docs.select(key.alias("id"), fields).join(chosen, "id", "left_semi")
    return kept.dropDuplicates(["id"]).select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates, named by its least id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = groups(docs.select(F.col("doc_id").alias("id"), "text"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
