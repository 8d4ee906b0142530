"""Directly addressable codes: random access, whole segments, and files read back."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
from tokenizers import Tokenizer

from cdmbridge.llm import codes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_any_token_and_all():
    rng = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 5000):
        ids = rng.choice([0, 1, 255, 256, 65_535, 65_536, 2**32 - 1, 300], n).astype(np.uint32)
        read = codes.Codes(codes.encode(ids))
        assert len(read) == n and (read.all() == ids).all()
        assert [read[i] for i in range(0, n, 7)] == ids[::7].tolist()


def test_files(spark):
    texts = {7: "Some words, and more.", 1: None, 2**40: "", -3: "ÀÉ déjà vu 🙂 it's <|endoftext|> 12,5 x\n\n\ty", 9: "again and " * 9000, 8: "Some words, and more."}
    folder = os.path.join(tempfile.mkdtemp(prefix="codes-"), "ids")
    docs = spark.createDataFrame([(t, i, 0) for i, t in texts.items()], "text string, doc_id bigint, part int").repartition(3)
    codes.write_ids(docs, folder, TOKENIZER, end=2, segment_tokens=100)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    got = {r.doc_id: tuple(r)[1:] for r in codes.read_ids(spark, folder).collect()}
    assert set(got) == set(texts)
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="codes-"), "ids")
    codes.write_ids(spark.createDataFrame([], "doc_id bigint, text string"), folder, TOKENIZER, end=2)
    assert codes.read_ids(spark, folder).count() == 0
