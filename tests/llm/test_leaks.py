"""Benchmark items in texts: whole, reordered, too little of them, and odd rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from cdmbridge.llm import leaks

rng = random.Random(4)
words = lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def greedy(text: list[str], item: list[str]) -> int:
    """Words of ``item`` under tiles, by comparing all places again for each tile."""
    free_t, free_i = [True] * len(text), [True] * len(item)
    while True:
        best = (leaks.TILE_WORDS - 1, 0, 0)
        for p in range(len(text)):
            for s in range(len(item)):
                n = 0
                while p + n < len(text) and s + n < len(item) and text[p + n] == item[s + n] and free_t[p + n] and free_i[s + n]:
                    n += 1
                if n > best[0]:
                    best = (n, p, s)
        n, p, s = best
        if n < leaks.TILE_WORDS:
            return free_i.count(False)
        free_t[p:p + n] = [False] * n
        free_i[s:s + n] = [False] * n


def test_tiles_match_plain_comparison():
    for _ in range(60):
        item = rng.choices("abc", k=25)
        text = rng.choices("abc", k=10) + item[13:] + rng.choices("abc", k=5) + item[:12]
        names = {c: i for i, c in enumerate("abc")}
        ti, ii = np.array([names[c] for c in text]), np.array([names[c] for c in item])
        common = [(p - s, s, p) for p in range(len(ti) - 4) for s in range(len(ii) - 4) if (ti[p:p + 5] == ii[s:s + 5]).all()]
        _, start, place = np.array(sorted(common)).T
        one = np.ones(len(place), np.int64)
        key, place, start, size = leaks._joined(one, place, start, one)
        assert size.sum() == len(common) and leaks.tile(place, start, size, len(item))[0] == greedy(text, item)


def test_matches_looked_at_in_parts(monkeypatch):
    """Texts and items of few different words match in very many places."""
    items = [(i, " ".join(rng.choices("ab", k=30))) for i in range(3)] + [(3, "a " * 30)]
    texts = [leaks.plain(" ".join(rng.choices("ab", k=n))) for n in (0, 4, 60, 300)] + [b"a " * 5000]
    whole = leaks.Items(items).find(texts, leaks.WordHashes(), 0.3)
    monkeypatch.setattr(leaks, "_MATCHES", 40)
    assert leaks.Items(items).find(texts, leaks.WordHashes(), 0.3) == whole
    assert whole[0] == whole[1] == [] and (3, 30, 30, 1) in whole[4]


def test_memory_for_a_repetitive_text():
    """One word repeated 300,000 times matches an item of 100 such words in 29 million places."""
    items, text, hashed = leaks.Items([(1, "same " * 100)]), b"same " * 300_000, leaks.WordHashes()
    tracemalloc.start()
    assert items.find([text], hashed, 0.8) == [[(1, 100, 100, 1)]]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6


def test_texts(spark):
    item, other = words(40), words(30)
    # invented passages stand for benchmark items
    texts = {
        1: " ".join(words(50) + item + words(50)), 2: " ".join(item[20:] + words(9) + item[:20]), 3: " ".join(item[:25] + words(100)), 4: None, 5: "",
        6: ", ".join(w.upper() for w in item) + "\n" + "! ".join(other), 7: " ".join(words(20_000) + other), 8: " ".join(words(60)),
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id int, text string, item_id int")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None), (None, ""), (13, "two words")], "item_id int, text string")
    found = docs.select("doc_id", leaks.leaks(docs.text, benchmark).alias("f")).collect()
    assert {r.doc_id: sorted(x.item_id for x in r.f) for r in found} == {1: [10], 2: [10], 3: [], 4: [], 5: [], 6: [10, 11], 7: [11], 8: []}
    kept = leaks.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 8]
    assert leaks.without_leaks(docs, benchmark.limit(0)).count() == 8 and leaks.without_leaks(docs.limit(0), benchmark).count() == 0
