"""Fingerprints and their groups against comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from cdmbridge.llm import simhash


def expected_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[j] < group[i] and (prints[i] ^ prints[j]).bit_count() <= radius:
                    group[i], changed = group[j], True
    return group


def test_fingerprints():
    for text in (None, "", " \n", "One", "one TWO", "One two three", "É b\x0bc d É b c d", "a b\x1cc d e", "long text " * 40_000, "long text " * 70_000):
        assert simhash.fingerprint(text) % 2**64 == expected_print(text)


def test_links_connect_what_all_pairs_connect(spark):
    """A chain, a dense cloud and lone fingerprints, with tiles small enough to be compared in pairs."""
    rng = random.Random(2)
    base, prints = rng.getrandbits(64), {0, 1, 7, 2**64 - 1}
    prints |= {base ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)} | {rng.getrandbits(64) for _ in range(50)}
    at = rng.getrandbits(64)
    for _ in range(30):
        prints.add(at := at ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    known = dict(enumerate(sorted(prints)))
    want = expected_groups(known, 2)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    frame = spark.createDataFrame([(signed(p),) for p in known.values()], "fp bigint")
    for tile in (8, 2048):
        group = {signed(p): signed(p) for p in known.values()}
        find = lambda x: x if group[x] == x else find(group[x])
        for a, b in simhash.near_links(frame, 2, tile).collect():
            assert (a ^ b).bit_count() <= 2 or ((a % 2**64) ^ (b % 2**64)).bit_count() <= 2
            group[find(a)] = find(b)
        got = {i: find(signed(p)) for i, p in known.items()}
        assert all((got[i] == got[j]) == (want[i] == want[j]) for i in known for j in known)


def test_groups_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").filter("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    prints = {r.doc_id: expected_print(r.text) for r in docs.collect()}
    want = expected_groups(prints, 2)
    rows = simhash.groups(docs.selectExpr("doc_id id", "text")).collect()
    assert {r.id: (r.fp % 2**64, r.component) for r in rows} == {i: (p, want[i]) for i, p in prints.items()}
    docs.unpersist()


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(400)))
    docs = spark.createDataFrame([(1, text, "a"), (2, text + " 400", "b"), (None, "other words", None), (None, "other words", None), (3, None, "c"), (3, "", "d")],
                                 "doc_id int, text string, fp string")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "")[:5] for r in kept.collect()) == ["", "0 1 2", "other"]
    assert simhash.keep_one(docs.limit(0)).count() == 0
