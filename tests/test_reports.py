"""Estimates within their stated error of the exact answers, and reports that
account for every row."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cdmbridge import jobs
from cdmbridge.plans import stem, visits
from cdmbridge.plans.conversion import Conversion
from cdmbridge.sources import Sources


def test_persons_per_concept_within_five_percent(spark, small_dir):
    conv = Conversion(Sources(spark, small_dir))
    exact = {r[0]: r[1] for r in conv.routed("condition_occurrence").filter(
        F.col("condition_concept_id").isNotNull()).groupBy("condition_concept_id").agg(
        F.countDistinct("person_id")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_persons_per_concept(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for concept, n in exact.items():
        assert abs(approx[concept] - n) <= 0.05 * n


def test_value_quantiles_within_rank_tolerance(spark, small_dir):
    conv = Conversion(Sources(spark, small_dir))
    values = {}
    for r in conv.routed("measurement").filter(F.col("value_as_number").isNotNull()).select(
            "measurement_concept_id", F.col("value_as_number").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r[0]: r for r in jobs.approx_value_quantiles(spark, small_dir).collect()}
    assert got.keys() == values.keys()
    for concept, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[concept]
        assert row.value_count == n
        slack = max(1, math.floor(0.01 * n))
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_value_quantiles_number_no_rows(spark, small_dir, monkeypatch):
    """Numbering sorts and stores every event, which quantiles don't need."""
    monkeypatch.setattr(stem, "assign_ids", None)
    monkeypatch.setattr(visits, "assign_ids", None)
    assert jobs.approx_value_quantiles(spark, small_dir).count() > 0


def test_source_checks_report_every_check(spark, odd_dir):
    rows = jobs.source_checks(spark, odd_dir).collect()
    assert len(rows) == 17 and all(r.failing_rows >= 0 for r in rows)
    assert len({(r.table_name, r.check) for r in rows}) == 17
