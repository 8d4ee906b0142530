"""Packing: every piece once, gapless sequences, and few of them."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cdmbridge.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """By trying all ways to fill sequences."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k, room in enumerate(rooms):
            if room >= lengths[i]:
                place(i + 1, rooms[:k] + [room - lengths[i]] + rooms[k + 1:])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_bound_is_never_above_the_fewest():
    rng = np.random.default_rng(5)
    for _ in range(150):
        lengths = -np.sort(-rng.integers(1, 13, rng.integers(1, 8)))
        at, _ = packing.best_fit(lengths, 12)
        assert packing.lower_bound(lengths, 12) <= fewest(tuple(lengths.tolist()), 12) <= at.max() + 1


def assert_gapless(rows, capacity: int) -> int:
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_many_groups_need_hardly_more_than_the_bound(spark):
    pieces = spark.range(6000).select("id", (1 + F.pmod(F.xxhash64("id"), F.lit(700))).alias("length"), F.lit("x").alias("_group_name"))
    rows = packing.pack(pieces, 1000, group=500).collect()
    assert sorted(r.id for r in rows) == list(range(6000))
    bound = packing.lower_bound(np.array([r.length for r in rows]), 1000)
    assert assert_gapless(rows, 1000) <= 1.01 * bound + 1


def test_documents(spark):
    texts = [None, "", "short text", "short text", "many words here " * 3000, "é🙂, " * 50]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, length int")
    rows = packing.pack_documents(docs, TOKENIZER, capacity=512).collect()
    assert_gapless(rows, 512)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        cuts = [ids[k:k + 512] for k in range(0, len(ids), 512)]
        assert [r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i] == cuts
        assert own == [(k, 512 * k, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cuts)]
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0
