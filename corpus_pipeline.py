"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those to go on with,
with their columns unchanged; the last returns the token ids of every piece of them, and where
it is packed.  Between
stages the documents are written out and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdmbridge.llm import credentials, leaks, packing, quality, simhash
from cdmbridge.llm.jobs import tokenizer_file
from cdmbridge.llm.storage import stored


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redacted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return credentials.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_texts),
    ("near-duplicates", one_of_each),
    ("benchmark leaks", unleaked),
    ("secrets", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of an extract."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
