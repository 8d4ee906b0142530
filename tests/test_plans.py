"""Physical plans of the event pipelines: no Python UDF, no nested-loop or cartesian
join, and the structured records scanned once when decoded."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdmbridge.operators import ids
from cdmbridge.operators.storage import stored
from cdmbridge.plans import stem
from cdmbridge.plans.conversion import Conversion
from cdmbridge.sources import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clinical_mapped", "therapy_mapped", "additional_values", "resolved_values",
                                  "stem_clinical", "stem_therapy", "stem_additional"])
def test_no_python_or_nested_loops(spark, small_dir, name):
    plan = _plan(getattr(Conversion(Sources(spark, small_dir)), name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name} plan has {bad}"


def test_structured_records_scanned_once(spark, small_dir):
    plan = _plan(Conversion(Sources(spark, small_dir)).additional_values)
    assert plan.count("additional.parquet") == 1


def test_code_maps_are_broadcast_to_the_events(spark, small_dir):
    conv = Conversion(Sources(spark, small_dir))
    plan = _plan(conv.clinical_mapped)
    events_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "BroadcastHashJoin" in events_join


def test_stem_rows_move_once(spark, monkeypatch):
    """Copies and rows off visit days drop, and one shuffle serves the visits, the copies and the order."""
    day = dt.date(2020, 1, 2)
    feed = spark.createDataFrame([(2, day), (1, day), (1, day), (1, dt.date(2020, 1, 3)), (1, None)], "p long, d date")
    feed = feed.select(*stem.stem_row(person_id=F.col("p"), start_date=F.col("d"), start_datetime=F.col("d")))
    visits = spark.createDataFrame([(7, 1, day), (8, 2, day), (9, 3, day)], "visit_occurrence_id long, person_id long, visit_start_date date")
    plans = []
    monkeypatch.setattr(ids, "stored", lambda df, name: plans.append(_plan(df)) or stored(df, name))
    rows = stem.stem([feed], visits).select("id", "person_id", "visit_occurrence_id", "start_date").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 7, day), (2, 2, 8, day)]
    assert plans[0].count("Exchange") == 1


def test_filters_reach_the_scan(spark, small_dir):
    conv = Conversion(Sources(spark, small_dir))
    plan = conv.person._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(accept)" in plan
