"""Phrases against counting them all in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from cdmbridge.llm import phrases

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def expected(rows: list[tuple], top: int, min_count: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            own = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(own)
            for k in (1, 2, 3):
                counts[lang or "und"].update(zip(*[own[i:] for i in range(k)]))
    out = []
    for lang, seen in counts.items():
        longer = Counter()
        for p, a in seen.items():
            if len(p) == 3 and a >= min_count:
                for inner in (p[:2], p[1:]):
                    longer[inner] = max(longer[inner], a)
        scored = []
        for p, a in seen.items():
            if len(p) > 1 and a >= min_count and 100 * longer[p] < 50 * a:
                score, k = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(spark, rows: list[tuple], top: int, min_count: int, **blocks) -> list[tuple]:
    frame = spark.createDataFrame(rows, "lang string, text string")
    return sorted(map(tuple, phrases.collocations(frame, top, min_count, **blocks).collect()))


def test_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "text").collect()]
    assert found(spark, rows, 2000, 10) == expected(rows, 2000, 10) != []


def test_odd_texts_and_blocks(spark):
    rows = [(None, "A b c. A b c,a  b\tc\nx"), ("en", "a b c a b c a b c"), ("en", ""), ("en", None), ("fr", "é è é è é è"),
            ("en", "a\x01 b a\x01 b a b"), ("en", "   "), ("en", ". . ."), (None, "a b c " * 5000)] * 4
    want = expected(rows, 5, 4)
    assert found(spark, rows, 5, 4) == want
    assert found(spark, rows, 5, 4, vocabulary_block=2, trie_block=1) == want
    assert found(spark, [], 5, 4) == []


def test_trie_counts_every_place():
    rng = np.random.default_rng(0)
    ids = rng.integers(-1, 40, 20_000).astype(np.int32) ** 2 * np.int32(17)
    ids[ids == 17] = -1
    listed = np.unique(rng.integers(0, 40, (500, 2)).astype(np.int32) ** 2 * np.int32(17), axis=0)
    at, which = phrases.Trie(listed).find(ids)
    place = {tuple(p): i for i, p in enumerate(listed.tolist())}
    want = [(i, place[p]) for i, p in enumerate(zip(ids.tolist(), ids[1:].tolist())) if p in place]
    assert list(zip(at.tolist(), which.tolist())) == want
