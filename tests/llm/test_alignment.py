"""Token alignment against plain Python over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cdmbridge.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(texts: list[str | None]) -> list[list[tuple[list[int], list[int]]]]:
    """The groups of each text, found token by token over the whole text."""
    known = alignment.Aligner(*FILES)
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    out = []
    for text in texts:
        tokens = [[(i, known.first_bytes[i]) for i in first.encode(f" {text}", add_special_tokens=False).ids],
                  [(i, known.second_bytes[i]) for i in second.encode(text or "")]]
        own = [([], [])]
        if text and all(b"".join(b for _, b in side) == f" {text}".encode() for side in tokens):
            ends, left = [0, 0], [iter(side) for side in tokens]
            while ends[0] < len(f" {text}".encode()) or ends[1] < ends[0]:
                side = int(ends[0] > ends[1])
                token, held = next(left[side])
                own[-1][side].append(token)
                ends[side] += len(held)
                if ends[0] == ends[1]:
                    own.append(([], []))
        out.append(own[:-1])
    return out


def expected(texts: list[str | None]) -> list[tuple]:
    all_groups = groups_of(texts)
    links = [[(a, b) for own, other in groups for a in own for b in other] for groups in all_groups]
    count = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    out = []
    for groups, own in zip(all_groups, links):
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own),
                    sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own),
                    hashlib.sha256(shown.encode()).hexdigest() if shown else ""))
    return out


def found(spark, texts: list[str | None], **settings) -> list[tuple]:
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    return [tuple(r)[1:] for r in sorted(alignment.align_documents(frame, *FILES, **settings).collect())]


def test_documents(spark, small_dir):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    assert found(spark, texts) == expected(texts)


def test_odd_texts_and_tables(spark):
    texts = ["x ", " x", "a  b", "a \n b", "\n", "  ", "a▁b", "<|endoftext|> <s> </s>", "日本語 テキスト " * 5, "a\x00b", "é" * 50, None, "",
             "x   y", "\ta\t b", " " * 40, "don't ' s", "a  b", "<unk>", "<0x41> ok", "a\x1c b", "\x85 x", "🙂 🙂‍↔️", "ab " * 200_000]
    texts += texts[:-1] + ["same text"] * 20
    want = expected(texts)
    assert found(spark, texts) == want
    assert found(spark, texts, table_pairs=40) == want  # several passes
    assert found(spark, []) == []


def test_each_text_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    docs = spark.range(60).select(F.col("id").alias("doc_id"), counted(F.concat(F.lit("some text "), "id")).alias("text"))
    assert len(alignment.align_documents(docs, *FILES, table_pairs=20).collect()) == 60
    assert read.value == 60


def test_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**40, 100_000))
    places = alignment.PairHash(keys)
    assert np.array_equal(np.sort(places.places(keys)), np.arange(len(keys)))
