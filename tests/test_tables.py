"""Tables that jobs write, providers, local code maps, and lookup tables that leave nothing cached."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdmbridge import jobs
from cdmbridge.plans import people, publish, vocabulary
from cdmbridge.plans.conversion import Conversion
from cdmbridge.sources import Sources


@pytest.mark.parametrize("name", ["location", "person", "source_to_standard", "visit_occurrence", "provider"])
def test_job_writes_its_table_and_a_rerun_replaces_it(spark, small_dir, name):
    path = f"{publish.release_folder(spark, small_dir, 'tables')}/{name}"
    rows = getattr(jobs, name)(spark, small_dir).count()
    assert rows == spark.read.parquet(path).count() > 0
    assert getattr(jobs, name)(spark, small_dir).count() == rows


def test_extracts_with_like_paths_get_their_own_folder(spark):
    long = "/x" * 60
    paths = ["/a/b", "/a_b", f"/one{long}", f"/two{long}"]
    assert len({publish.release_folder(spark, p, "full") for p in paths}) == 4
    assert publish.release_folder(spark, "/a/b/", "full") == publish.release_folder(spark, "/a/b", "full")


def test_lookup_tables_stay_out_of_memory(spark, small_dir):
    spark.catalog.clearCache()
    Conversion(Sources(spark, small_dir)).stem_clinical.count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_provider(spark):
    staff = spark.createDataFrame([(100007, 1, 4), (200007, 2, 5), (300008, None, None), (400008, 0, 99)], "staffid long, gender int, role int")
    roles = spark.createDataFrame([(4, "Nurse"), (4, "nurse "), (5, "Partner")], "code int, name string")
    local = spark.createDataFrame([("4", 11), ("4", 10)], "source_code string, target_concept_id int")
    rows = people.provider(staff, roles, local).select(
        "provider_id", "care_site_id", "gender_concept_id", "specialty_source_value", "specialty_concept_id").collect()
    assert sorted(map(tuple, rows)) == [(100007, 7, 8507, "Nurse", 10), (200007, 7, 8532, "Partner", None),
                                        (300008, 8, 0, None, None), (400008, 8, 0, None, None)]


def test_local_code_map_rows(spark):
    """A local code is described by any concept in one map, by valid ones in the other."""
    day = dt.date(2000, 1, 1)
    concept = spark.createDataFrame(
        [(0, "none", "Metadata", "None", "x", None, "0", day, day, None), (5, "old", "Condition", "SNOMED", "f", "S", "55", day, day, "D")],
        "concept_id int, concept_name string, domain_id string, vocabulary_id string, concept_class_id string, standard_concept string, "
        "concept_code string, valid_start_date date, valid_end_date date, invalid_reason string")
    relations = spark.createDataFrame([], "concept_id_1 int, concept_id_2 int, relationship_id string, invalid_reason string")
    local = spark.createDataFrame([("A", 0, "mine", "a", 5, "SNOMED", None), ("B", 0, "mine", "b", 5, "SNOMED", "D")],
                                  "source_code string, source_concept_id int, source_vocabulary_id string, source_code_description string, "
                                  "target_concept_id int, target_vocabulary_id string, invalid_reason string")
    mine = lambda df: [(r.source_code, r.source_domain_id, r.target_concept_id, r.target_concept_name, r.source_concept_class_id)
                       for r in df.filter(F.col("source_vocabulary_id") == "mine").collect()]
    assert mine(vocabulary.source_to_source(concept, local)) == [("A", "Metadata", 5, "old", "f")]
    assert mine(vocabulary.source_to_standard(concept, relations, local)) == [("A", "Metadata", 5, None, None)]


def test_resuming_a_finished_run_builds_nothing(spark, small_dir):
    out = f"{publish.release_folder(spark, small_dir, 'resume-test')}"
    conv = Conversion(Sources(spark, small_dir))
    publish.Release(conv, out, resume=False, tables=["location", "person", "condition_era"]).run_tables_only()
    again = Conversion(Sources(spark, small_dir))
    publish.Release(again, out, tables=["location", "person", "condition_era"]).run_tables_only()
    assert set(again.__dict__) == {"src", "spark", "cfg"}


def test_a_rerun_that_stops_at_once_is_incomplete(spark, small_dir):
    out = f"{publish.release_folder(spark, small_dir, 'rerun-test')}"
    conv = Conversion(Sources(spark, small_dir))
    publish.Release(conv, out, resume=False, tables=["location"]).run()
    assert publish.is_complete(spark, out)
    publish.Release(conv, out, resume=False, tables=["location"])
    assert not publish.is_complete(spark, out)
