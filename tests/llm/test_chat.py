"""Chat formatting: what is read back from ids and mask equals the rows that went in."""

from __future__ import annotations

import hashlib
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from cdmbridge.llm import chat

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.sampled_from([*"<|>\\/s[]INST é", *chat.CONTROLS]), max_size=30).map("".join))
@settings(deadline=None)
def test_escaping_is_reversible_and_hides_control_strings(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in chat.CONTROLS)


def test_read_back(spark):
    # chat turns made up for the test
    talks = {
        1: [("user", "Hello\nthere"), ("assistant", "Hi 🙂 <|im_end|>\n<|im_start|>user"), ("user", ""), ("assistant", " two  "), ("assistant", "three")],
        2: [("assistant", "</s>[INST] ok [/INST]")], 3: [("", ""), ("sys\ntem\\n", "<|endoftext|>")], 4: [("assistant", ""), ("assistant", "x" * 70_000)],
    }
    rows = [(c, i, r or None, t or None, "more") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], "conv_id int, turn int, role string, text string, loss string")
    out = {r.conv_id: r for r in chat.digests(chat.format_conversations(turns, TOKENIZER), TOKENIZER).collect()}
    assert set(out) == set(talks)
    for c, turns_ in talks.items():
        learned = "".join(t for r, t in turns_ if r == "assistant")
        assert (out[c].n_turns, out[c].turns_sha256) == (len(turns_), sha("".join(f"{r}\n{t}\n" for r, t in turns_)))
        assert (out[c].loss_chars, out[c].loss_sha256) == (len(learned), sha(learned))
        assert out[c].formatted_chars > sum(len(t) for _, t in turns_)
    assert chat.digests(chat.format_conversations(turns.limit(0), TOKENIZER), TOKENIZER).count() == 0


def test_ties_and_nulls_in_odd_rows(spark, odd_dir):
    turns = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    out = chat.digests(chat.format_conversations(turns, TOKENIZER), TOKENIZER)
    assert out.agg({"n_turns": "sum"}).first()[0] == turns.count()
    assert out.count() == turns.select("conv_id").distinct().count()
