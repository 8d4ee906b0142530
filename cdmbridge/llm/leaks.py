"""Finding benchmark passages in training texts by greedy string tiling.

Words are hashed, and a running Karp-Rabin hash over five words at a time is looked up among
those of the benchmark items.  The runs that a text shares with an item are then tiled: the
longest common run whose words are all free is marked, again and again, until none of five
words is left.  The share of the item's words under tiles is its coverage, in whatever order
the text has them, so reordered passages are caught too.

Items are taken in blocks of bounded size; every block is sent to the executors and held
against all texts, which are never shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TILE_WORDS = 5
COVERAGE = 0.8
BLOCK_WORDS = 2_000_000  # of benchmark items sent to the executors at once, 16 bytes each
_CHARS = 1 << 20  # of texts hashed at once
_MATCHES = 1 << 21  # looked at together
_BLANKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_FOUND = "array<struct<item_id: bigint, item_words: int, matched_words: int, tiles: int>>"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHashes:
    """Hashes of the words (lower case; ASCII signs and blanks part them) of many texts."""

    def __init__(self) -> None:
        self._resize(_CHARS)

    def _resize(self, n: int) -> None:
        self.up, self.down = _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, and the number of the text that each is in."""
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        if len(data) >= len(self.up):
            self._resize(len(data))
        edges = np.flatnonzero(np.diff(data != 32, prepend=False))
        start, end = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * self.up[:len(data)], dtype=np.uint64)])
        hashes = (sums[end] - sums[start]) * self.down[start]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_MIX)
        ends = np.cumsum([len(t) + 1 for t in texts])
        return hashes ^ (hashes >> np.uint64(29)), np.searchsorted(ends, start, "right")


def plain(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_BLANKS)


def _runs(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The running hash of TILE_WORDS words, and where it lies within one text."""
    n = max(0, len(hashes) - TILE_WORDS + 1)
    factor = _powers(_BASE, TILE_WORDS)
    total = reduce(np.add, [hashes[i:i + n] * factor[i] for i in range(TILE_WORDS)])
    inside = np.flatnonzero(owner[:n] == owner[TILE_WORDS - 1:TILE_WORDS - 1 + n])
    return total[inside], inside


class Items:
    """A block of benchmark items, by the running hashes of their words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        hashes, owner = WordHashes()([plain(t) for _, t in items])
        self.words = np.bincount(owner, minlength=len(items))
        runs, at = _runs(hashes, owner)
        order = np.argsort(runs, kind="stable")
        self.runs, self.item = runs[order], owner[at][order]
        self.at = (at - (np.cumsum(self.words) - self.words)[owner[at]])[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.runs >> np.uint64(42)] = True

    def find(self, texts: list[bytes], hashed: WordHashes, coverage: float) -> list[list[tuple[int, int, int, int]]]:
        """For each text the items covered at least so far: (item id, its words, words matched, tiles)."""
        hashes, owner = hashed(texts)
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        runs, at = _runs(hashes, owner)
        likely = np.flatnonzero(self.maybe[runs >> np.uint64(42)])
        first, last = (np.searchsorted(self.runs, runs[likely], side) for side in ("left", "right"))
        counts = last - first
        parts = []
        # Repetitive texts have very many matches, but few runs of them.
        for some in np.split(np.arange(len(likely)), np.flatnonzero(np.diff(np.cumsum(counts) // _MATCHES)) + 1):
            n = counts[some]
            entry = np.arange(n.sum()) + np.repeat(first[some] - (np.cumsum(n) - n), n)
            place = np.repeat(at[likely[some]], n)
            parts.append(_joined(owner[place] * len(self.ids) + self.item[entry], place, self.at[entry], np.ones(len(place), np.int64)))
        key, place, start, size = _joined(*map(np.concatenate, zip(*parts, strict=True))) if len(parts) > 1 else parts[0]
        edges = np.flatnonzero(np.diff(key, prepend=-1, append=-1)).tolist() if len(key) else []
        for a, b in zip(edges, edges[1:]):
            text, item = divmod(int(key[a]), len(self.ids))
            words = int(self.words[item])
            matched, tiles = tile(place[a:b], start[a:b], size[a:b], words)
            if matched >= coverage * words:
                found[text].append((self.ids[item], words, matched, tiles))
        return found


def _joined(key: np.ndarray, place: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of the same key that go on in each other, as one; sorted by key."""
    order = np.lexsort((start, place - start, key))
    key, place, start, size = key[order], place[order], start[order], size[order]
    new = (np.diff(key) != 0) | (np.diff(place - start) != 0) | (start[1:] != start[:-1] + size[:-1])
    heads = np.flatnonzero(np.append(True, new)[:len(key)])
    return key[heads], place[heads], start[heads], np.add.reduceat(size, heads) if len(heads) else size


def tile(place: np.ndarray, start: np.ndarray, size: np.ndarray, words: int) -> tuple[int, int]:
    """Words of an item under tiles, and the number of tiles.  The common runs of ``size`` tiles'
    starts lie at ``place`` in the text and ``start`` in the item."""
    order = np.lexsort((start, place, -size))
    place, start, size = place[order], start[order], size[order] + TILE_WORDS - 1
    free, used = np.ones(words, bool), set()
    waiting: list[tuple[int, int, int]] = []  # what is left of runs that were partly covered
    at = tiles = 0
    while (at < len(size) or waiting) and free.sum() >= TILE_WORDS:
        if at < len(size) and (not waiting or (-size[at], place[at], start[at]) < waiting[0]):
            n, p, s = -int(size[at]), int(place[at]), int(start[at])
            at += 1
        else:
            n, p, s = heapq.heappop(waiting)
        open_ = [free[s + i] and p + i not in used for i in range(-n)]
        if all(open_):
            free[s:s - n] = False
            used.update(range(p, p - n))
            tiles += 1
            # Runs without a tile's length of free words have nothing to add.
            room = np.append(0, np.cumsum(free))
            room = np.append(0, np.cumsum(room[TILE_WORDS:] - room[:-TILE_WORDS] == TILE_WORDS))
            useful = room[start[at:] + size[at:] - TILE_WORDS + 1] > room[start[at:]]
            place, start, size, at = place[at:][useful], start[at:][useful], size[at:][useful], 0
            continue
        i = 0
        while i < -n:
            j = i
            while j < -n and open_[j]:
                j += 1
            if j - i >= TILE_WORDS:
                heapq.heappush(waiting, (i - j, p + i, s + i))
            i = j + 1
    return words - int(free.sum()), tiles


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("bigint"), F.coalesce("text", F.lit(""))).toLocalIterator():
        block.append(tuple(row))
        size += len(row[1]) // 2 + 1  # words at most
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks(text: Column, benchmark: DataFrame, coverage: float = COVERAGE) -> Column:
    """The items of ``benchmark`` (item_id, text) that a text holds: an array of (item_id,
    item_words, matched_words, tiles).  A null text holds none, nor is an item of under five
    words found."""
    def against(block: list[tuple[int, str]]) -> Column:
        sent = benchmark.sparkSession.sparkContext.broadcast(Items(block))

        @F.pandas_udf(_FOUND)
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            items, hashed = sent.value, WordHashes()
            for batch in batches:
                out, some, size = [], [], 0
                for value in batch:
                    some.append(plain(value))
                    size += len(some[-1])
                    if size >= _CHARS:
                        out += items.find(some, hashed, coverage)
                        some, size = [], 0
                out += items.find(some, hashed, coverage) if some else []
                names = ("item_id", "item_words", "matched_words", "tiles")
                yield pd.Series([[dict(zip(names, x, strict=True)) for x in found] for found in out], dtype=object)

        return find(text)

    found = [against(block) for block in _blocks(benchmark)]
    return F.concat(*found) if found else F.array().cast(_FOUND)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged."""
    return docs.filter(F.size(leaks(F.col(text), benchmark)) == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items: a row for each such pair."""
    found = leaks(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pairs = docs.select("doc_id", found.alias("found")).select("doc_id", F.explode("found").alias("f"))
    return pairs.select("doc_id", "f.*", (F.col("f.matched_words") / F.col("f.item_words")).alias("coverage"))
