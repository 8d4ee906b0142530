"""Token counts equal the tokenizers library's."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cdmbridge.llm import counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
library = Tokenizer.from_file(TOKENIZER)
own = counts.transducer(TOKENIZER)
tokens = lambda text: len(library.encode(text, add_special_tokens=False).ids)


@given(st.one_of(st.text(max_size=80), st.text("abcdeinorst 'lv.,\n0123", max_size=200), st.text("  \t\nA\u00e9\u4e2d🙂", max_size=60)), st.integers(1, 40))
@settings(max_examples=600, deadline=None)
def test_any_text_in_any_chunks(text, chunk):
    assert own.count(text, chunk) == own.count(text) == tokens(text)


def test_long_and_special_texts():
    for text in ("a" * 3000, "é" * 999, " " * 5000, "ab " * 40_000, "x<|endoftext|> y<|endoftext|>", "internationalisation's don't 'll", "=" * 777, "中文" * 500):
        assert own.count(text) == own.count(text, 100) == tokens(text), text[:40]


def test_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    got = counts.count_tokens(docs, TOKENIZER, 1024).collect()
    want = [(i, len(t.encode()), n, n > 1024) for i, t in texts for n in [tokens(t)]]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert counts.count_tokens(docs.limit(0), TOKENIZER, 1024).count() == 0
