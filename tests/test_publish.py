"""Releases: reruns give the same tables, a release in chunks equals one run, and a
stopped run is finished without duplicating rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cdmbridge.plans import publish
from cdmbridge.plans.conversion import Conversion
from cdmbridge.sources import Sources


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_publish_twice_same_counts_and_chunks_agree(spark, small_dir):
    out = tempfile.mkdtemp(prefix="release-")
    first = _counts(publish.publish_cdm(Conversion(Sources(spark, small_dir)), out))
    assert publish.is_complete(spark, out)
    second = _counts(publish.publish_cdm(Conversion(Sources(spark, small_dir)), out))
    assert first == second and set(first) == set(publish.RELEASE_TABLES)
    chunked_out = tempfile.mkdtemp(prefix="chunked-")
    chunked = _counts(publish.publish_by_chunks(Conversion(Sources(spark, small_dir)), chunked_out, 3))
    assert chunked == first and publish.is_complete(spark, chunked_out)
    ids = spark.read.parquet(*[f"{chunked_out}/chunk={c}/visit_occurrence" for c in range(3)])
    assert ids.select("visit_occurrence_id").distinct().count() == ids.count()
    single = spark.read.parquet(f"{out}/condition_occurrence").drop("condition_occurrence_id", "visit_occurrence_id")
    parts = spark.read.parquet(*[f"{chunked_out}/chunk={c}/condition_occurrence" for c in range(3)]).drop(
        "condition_occurrence_id", "visit_occurrence_id")
    assert single.exceptAll(parts).isEmpty() and parts.exceptAll(single).isEmpty()


def test_resume_replaces_a_partial_table(spark, small_dir):
    out = tempfile.mkdtemp(prefix="resume-")
    conv = Conversion(Sources(spark, small_dir))
    publish.Release(conv, out, resume=False, tables=publish.RELEASE_TABLES[:3]).run_tables_only()
    assert not publish.is_complete(spark, out)
    partial = conv.visit_occurrence.limit(5)
    partial.write.mode("overwrite").parquet(f"{out}/visit_occurrence")
    counts = _counts(publish.resume_publish(Conversion(Sources(spark, small_dir)), out))
    assert counts["visit_occurrence"] == conv.visit_occurrence.count()
    assert publish.is_complete(spark, out)
    ledger = spark.read.parquet(f"{out}/_ledger")
    assert ledger.groupBy("run_id").count().count() == 1
    assert ledger.filter(F.col("table_name") == "location").count() == 1


def test_fewer_chunks_than_before(spark, small_dir, monkeypatch):
    """Only two tables are released here, as the chunks' folders are what matters."""
    monkeypatch.setattr(publish, "RELEASE_TABLES", ["location", "person"])
    out = tempfile.mkdtemp(prefix="fewer-")
    conv = Conversion(Sources(spark, small_dir))
    publish.publish_by_chunks(conv, out, 3)
    counts = _counts(publish.publish_by_chunks(conv, out, 2))
    people = spark.read.parquet(*[f"{out}/chunk={c}/person" for c in range(3)])
    assert people.count() == people.select("person_id").distinct().count() == counts["person"] == conv.person.count()


def test_a_release_keeps_nothing_it_was_built_from(spark, small_dir):
    """Numbered rows are stored under the checkpoint folder while their table is written."""
    kept = publish.release_folder(spark, small_dir, "kept").split("/releases/")[0].removeprefix("file:")
    before = set(os.listdir(kept))
    conv = Conversion(Sources(spark, small_dir))
    publish.Release(conv, tempfile.mkdtemp(prefix="lean-"), resume=False, tables=["visit_detail", "visit_occurrence", "specimen"]).run()
    left = [name for name in set(os.listdir(kept)) - before if name.startswith(("ordered-rows", "visit-details"))]
    assert left == [] and conv.visit_occurrence.count() > 0
