"""Intermediate tables in the folder that all executors share, and the room that they take."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_made: ContextVar[list[str] | None] = ContextVar("folders made since temporary_tables was entered", default=None)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet and read back: made once, and safe from lost executors."""
    folder = new_folder(df.sparkSession, purpose)
    if (made := _made.get()) is not None:
        made.append(folder)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling run has made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Tables :func:`stored` inside are removed at the end.  Only what was written from them can be
    read afterwards."""
    token = _made.set([])
    try:
        yield
    finally:
        folders = _made.get()
        _made.reset(token)
        for folder in folders:
            remove(spark, folder)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """What a write inside has shuffled is removed when the write ends, not when Spark's driver next
    collects garbage, so that a long run of writes needs only the room of its largest."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
