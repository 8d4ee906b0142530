"""The stages from raw documents to packed sequences, over odd rows and an empty table."""

from __future__ import annotations

import corpus_pipeline
from cdmbridge.llm.storage import stored


def test_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.dtypes == docs.dtypes, name
        docs = stored(kept, "test-stage")
        assert 0 < docs.count() <= count
        count = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_table(spark, odd_dir):
    empty = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd_dir).count() == 0
