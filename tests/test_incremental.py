"""Tables kept up to date: the merged tables equal a full rebuild, visits keep their
ids, a merge leaves all earlier files as they are, and compacting changes no row."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from cdmbridge import jobs
from cdmbridge.plans import eras, incremental, visits
from cdmbridge.plans.conversion import Conversion, entered_stem
from cdmbridge.sources import Sources


def _files(out: str) -> dict[str, float]:
    """Every data file with the time it was written."""
    found = [os.path.join(folder, f) for folder, _, files in os.walk(out) for f in files if f.endswith(".parquet") and "_ledger" not in folder]
    return {f: os.path.getmtime(f) for f in found}


def test_visit_upsert_keeps_ids_and_equals_rebuild(spark, small_dir):
    src = Sources(spark, small_dir)
    out = tempfile.mkdtemp(prefix="visits-")
    entered = F.col("sysdate") <= F.lit("2015-12-31").cast("date")
    incremental.load_visits(visits.day_maxima([src.clinical.filter(entered), src.therapy.filter(entered)],
                                              src.consultation), out)
    first = {(r.person_id, r.visit_start_date): r.visit_occurrence_id for r in incremental.read_visits(spark, out).collect()}
    before = _files(out)
    late = visits.day_maxima([src.clinical.filter(~entered), src.therapy.filter(~entered)], src.consultation)
    incremental.merge_visits(spark, out, late)
    after = _files(out)
    assert before.items() < after.items()
    final = incremental.read_visits(spark, out).collect()
    ids = [r.visit_occurrence_id for r in final]
    assert len(ids) == len(set(ids))
    for r in final:
        if (r.person_id, r.visit_start_date) in first:
            assert r.visit_occurrence_id == first[(r.person_id, r.visit_start_date)]
        else:
            assert r.visit_occurrence_id > max(first.values())
    cols = ["person_id", "visit_start_date", "provider_id", "care_site_id", "visit_source_value"]
    rebuilt = jobs.visit_occurrence(spark, small_dir).select(*cols)
    merged = spark.createDataFrame(final).select(*cols)
    assert rebuilt.exceptAll(merged).isEmpty() and merged.exceptAll(rebuilt).isEmpty()
    incremental.merge_visits(spark, out, late)
    assert sorted(incremental.read_visits(spark, out).collect()) == sorted(final)
    incremental.compact_visits(spark, out)
    assert sorted(incremental.read_visits(spark, out).collect()) == sorted(final)
    assert after.items() <= _files(out).items()  # of use to readers that began before


def test_merge_leaves_untouched_eras_alone(spark):
    out = tempfile.mkdtemp(prefix="eras-")
    d = F.to_date
    occ = spark.createDataFrame(
        [(1, 10, "2020-01-01", "2020-01-05"), (1, 10, "2020-03-01", "2020-03-02"), (2, 10, "2020-01-01", None),
         (1, 11, "2020-01-01", "2020-01-01")],
        "person_id long, condition_concept_id int, condition_start_date string, condition_end_date string",
    ).select("person_id", "condition_concept_id", d("condition_start_date").alias("condition_start_date"),
             d("condition_end_date").alias("condition_end_date"))
    incremental.load_condition_eras(eras.condition_intervals(occ), out)
    before = _files(out)
    # a late occurrence bridging person 1's two eras of concept 10
    late = spark.createDataFrame([(1, 10, "2020-02-01", "2020-02-03")], "person_id long, condition_concept_id int, "
                                 "s string, e string").select(
        "person_id", "condition_concept_id", d("s").alias("condition_start_date"), d("e").alias("condition_end_date"))
    incremental.merge_condition_eras(spark, out, eras.condition_intervals(late))
    got = sorted(tuple(r) for r in incremental.read_condition_eras(spark, out).collect())
    expected = sorted(tuple(r) for r in eras.condition_spans(eras.condition_intervals(occ.unionByName(late))).select(
        *incremental.ERA_COLUMNS).collect())
    assert got == expected
    assert before.items() < _files(out).items()
    base, later = incremental.GrowingTable(spark, out).parts()
    assert (base.count(), later.count()) == (4, 1)
    assert any(r[0] == 1 and r[1] == 10 and r[4] == 3 for r in got)


def test_eras_merged_bit_by_bit_equal_a_rebuild(spark):
    """Made-up occurrences of all lengths, merged in four parts, the last of them twice."""
    rng = random.Random(5)
    day = dt.date(2020, 1, 1)
    rows = [(rng.randrange(4), rng.randrange(2), start := day + dt.timedelta(rng.randrange(900)),
             rng.choice([None, start, start + dt.timedelta(rng.randrange(-3, 60))]), rng.randrange(4)) for _ in range(300)]
    occurrences = spark.createDataFrame(
        rows, "person_id bigint, condition_concept_id int, condition_start_date date, condition_end_date date, part int")
    out = tempfile.mkdtemp(prefix="eras-parts-")
    part = lambda i: eras.condition_intervals(occurrences.filter(F.col("part") == i))
    incremental.load_condition_eras(part(0), out)
    for i in (1, 2, 3, 3):
        incremental.merge_condition_eras(spark, out, part(i))
        if i == 2:
            incremental.compact_condition_eras(spark, out)
    want = eras.condition_spans(eras.condition_intervals(occurrences)).select(*incremental.ERA_COLUMNS)
    assert sorted(incremental.read_condition_eras(spark, out).collect()) == sorted(want.collect())


def test_eras_need_neither_numbered_visits_nor_distinct_events(spark, small_dir, monkeypatch):
    """Only the days with a visit count, and an occurrence that was entered twice changes no era."""
    monkeypatch.setattr(visits, "assign_ids", None)
    conv = Conversion(Sources(spark, small_dir))
    events = entered_stem(conv)
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Aggregate [" in line and "source_value" in line for line in plan.splitlines())
    days = conv.visit_days.select("person_id", F.col("visit_start_date").alias("start_date"))
    assert not events.isEmpty() and events.join(days, ["person_id", "start_date"], "left_anti").isEmpty()
