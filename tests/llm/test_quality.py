"""Text statistics against plain Python, and the learned verdict against labels."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cdmbridge.llm import quality

TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h a b c d e f g h", "w " * 5000, "x\nx\n \nx \ny", " a b\x1cc d", "# a $1 <b> | * 100%\r\n",
         " ".join(map(str, range(300))) + "\n" + " ".join(map(str, range(100, 140))), "no stop " * 9 + "🙂🙂 end"]


def expected(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)})}


def test_statistics(spark, odd_dir):
    odd = [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    texts = TEXTS + odd
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", quality.statistics(F.col("text")).alias("s")).collect()
    for r in rows:
        want = expected(texts[r.id])
        assert {k: r.s[k] for k in want} == want, repr(texts[r.id])[:200]


def test_rules_learn_from_agreement():
    """Two rules that agree count for more than one that votes at random."""
    patterns = [((1, 1, v), 450) for v in (1, -1)] + [((-1, -1, v), 50) for v in (1, -1)]
    model = quality.learn(patterns, ["a", "b", "noise"])
    assert model.weights["a"][-1] < -1 and abs(model.weights["noise"][-1]) < 0.3


def test_verdict_agrees_with_labels(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    rows = quality.text_quality(spark, folder).join(labels, "doc_id").select("kept", "quality", "base_failed").collect()
    good = [r for r in rows if r.quality == 1 and not r.base_failed]
    assert sum(r.kept for r in good) >= 0.97 * len(good) > 0
    assert sum(r.kept == (r.quality == 1) for r in rows) >= 0.7 * len(rows)


@pytest.mark.parametrize("texts", [[], [None], ["", None, "good words " * 3]])
def test_small_tables(spark, texts):
    docs = spark.createDataFrame([(t, 1, None) for t in texts], "text string, stats int, n_words string")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 0
