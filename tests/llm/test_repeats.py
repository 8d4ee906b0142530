"""Passages that repeat across documents: all but the first are cut out."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cdmbridge.llm import repeats

rng = random.Random(11)


def sentence(n: int = 12) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)).capitalize() + "."


def test_sentences_cover_the_text():
    for text in ("", "a", "One. Two!  Three\nfour.five 1.5 end", "\n\n.\n", "no end", sentence(200)):
        spans = repeats.sentences(text)
        assert "".join(text[a:b] for a, b in spans) == text


def test_only_the_first_of_a_repeated_passage_stays(spark):
    passage = " ".join(sentence() for _ in range(5))
    own = [" ".join(sentence() for _ in range(4)) for _ in range(6)]
    texts = {
        1: f"{own[0]} {passage} {own[1]}", 2: f"{own[2]}\n{passage.upper()}\n{own[3]}", 3: f"{own[4]} {passage} {passage}", 4: own[5], 5: None, 6: "", 7: own[5],
    }
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id int, text string")
    spans = repeats.repeated_runs(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("s")).collect()
    left = {r.doc_id: repeats.cut(texts[r.doc_id], [tuple(x) for x in r.s]) for r in spans}
    assert {i: t.split() for i, t in left.items()} == {2: f"{own[2]} {own[3]}".split(), 3: own[4].split(), 7: []}


def test_passages_without_punctuation(spark):
    passage, other = sentence(60)[:-1].lower(), [sentence(40)[:-1].lower() for _ in range(4)]
    texts = {1: f"{other[0]} {passage} {other[1]}", 2: f"{other[2]} {passage} {other[3]}"}
    docs = spark.createDataFrame([*texts.items()], "doc_id int, text string")
    left = set(repeats.cut(texts[2], [(r.start, r.end) for r in repeats.repeated_runs(docs).collect()]).split())
    assert left >= {*other[2].split(), *other[3].split()} and len(left & {*passage.split()}) < 40


def test_no_passage_of_fifty_words_is_left():
    """With and without full stops, within other words, and of one word only."""
    for n in range(300):
        passage = (sentence(50)[:-1], f"{sentence(17)} {sentence(16)} {sentence(17)[:-1]}", "word " * 50)[n % 3].lower().split()
        first, second = (" ".join([sentence(30)[:-1], *passage, sentence(30)]) for _ in range(2))
        known = {h for h, _, _ in repeats.runs(first)}
        left = repeats.cut(second, [(a, b) for h, a, b in repeats.runs(second) if h in known]).split()
        assert 60 <= len(left) <= 60 + 2 * 6


def test_every_run_against_plain_comparison(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").filter("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    seen, want = set(), set()
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        for _, start, end in repeats.runs(r.text or ""):
            words = " ".join(r.text[start:end].lower().split())
            if words in seen:
                want.add((r.doc_id, start, end))
            seen.add(words)
    assert {tuple(r) for r in repeats.repeated_runs(docs).collect()} == want
    docs.unpersist()


def test_every_document_is_returned(spark):
    """Clean ones unchanged; those without an id lose what repeats, each by its own places."""
    passage, own = " ".join(sentence() for _ in range(5)), [" ".join(sentence() for _ in range(8)) for _ in range(4)]
    texts = [(1, f"{passage} {own[0]}"), (2, own[1]), (3, None), (4, ""), (None, f"{own[2]} "), (None, passage), (5, f"{own[3]} {passage}")]
    rows = repeats.without_repeats(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    left = [(1, own[0]), *texts[1:6], (5, f"{own[3]} ")]  # a document without an id comes before the others
    assert sorted(map(str, ((r.doc_id, r.text) for r in rows))) == sorted(map(str, left))
    assert {r.doc_id for r in rows if r.removed} == {1, 5} and all(r.removed is not None for r in rows)
