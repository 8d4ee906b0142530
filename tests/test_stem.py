"""The stem's rows on a few events made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cdmbridge.operators import ids, storage
from cdmbridge.plans import slots, stem

D = [dt.date(2020, 1, d) for d in range(1, 10)]


def _events(spark, rows):
    """Stem rows from (person, day, concept, unit, end)."""
    made = spark.createDataFrame(rows, "p long, d date, c int, u string, e date")
    return made.select(*stem.stem_row(domain_id=F.lit("Condition"), person_id=F.col("p"), start_date=F.col("d"), end_date=F.col("e"),
                                      start_datetime=F.col("d").cast("timestamp_ntz"), concept_id=F.col("c"), unit_source_value=F.col("u")))


def _visits(spark):
    return spark.createDataFrame([(7, 1, D[0]), (8, 1, D[1]), (9, 2, D[0])], "visit_occurrence_id long, person_id long, visit_start_date date")


def test_numbered_once_and_sorted_once(spark, monkeypatch):
    """Copies, also across feeds, count once, and rows off visit days drop.  The rows that are
    stored come from a single sort."""
    plans, stored = [], ids.stored
    monkeypatch.setattr(ids, "stored", lambda df, purpose: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df, purpose))
    first = _events(spark, [(2, D[0], 5, None, None), (1, D[1], 5, None, None), (1, D[0], 6, None, D[3]), (1, D[0], 5, None, None),
                            (1, D[0], 5, "mg", None), (1, D[0], 5, "g", None), (1, D[5], 5, None, None), (None, D[0], 5, None, None)])
    second = _events(spark, [(1, D[0], 5, None, None), (1, D[0], 5, "mg", None), (1, D[0], None, None, None)])
    got = stem.stem([first, second], _visits(spark)).orderBy("id").collect()
    assert [(r.id, r.person_id, r.visit_occurrence_id, r.concept_id, r.unit_source_value, r.end_date) for r in got] == [
        (1, 1, 7, 5, "g", None), (2, 1, 7, 5, "mg", None), (3, 1, 7, 5, None, None), (4, 1, 7, 6, None, D[3]),
        (5, 1, 7, None, None, None), (6, 1, 8, 5, None, None), (7, 2, 9, 5, None, None)]
    assert all(r.start_datetime == dt.datetime.combine(r.start_date, dt.time()) for r in got)
    assert plans[0].count("+- Sort [") == 1 and "HashAggregate" not in plans[0].split("Exchange rangepartitioning")[0]


def test_rows_of_one_domain_keep_their_ids_and_are_stored_alone(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(ids, "stored", lambda df, purpose: kept.append(stored(df, purpose)) or kept[-1])
    stored = storage.stored
    events = _events(spark, [(1, D[0], 5, None, None), (1, D[1], 6, None, None), (2, D[0], 7, "g", None), (2, D[0], 7, "g", None)])
    rows = events.withColumn("domain_id", F.when(F.col("concept_id") != 6, "Drug"))  # one without a domain
    whole = stem.stem([rows], _visits(spark)).filter("domain_id = 'Drug'").collect()
    assert sorted(stem.stem([rows], _visits(spark), ("Drug",)).collect()) == sorted(whole) and {r.id for r in whole} == {1, 3}
    assert kept[-1].count() == 3 and kept[-1].filter("_values is not null").count() == 2


def test_more_visits_are_sorted_by_more_tasks(spark, monkeypatch):
    """However many visits there are, a task sorts the events of about the same number of them."""
    monkeypatch.setattr(stem, "VISITS_PER_TASK", 10)
    visits = spark.range(400).selectExpr("id + 1 AS visit_occurrence_id", "id AS person_id", "DATE'2020-01-01' AS visit_start_date")
    events = _events(spark, [(p, D[0], c, None, None) for p in range(400) for c in (5, 6)])
    got = stem.stem([events], visits).withColumn("file", F.input_file_name()).collect()
    assert sorted((r.id, r.person_id, r.visit_occurrence_id) for r in got) == [(i + 1, i // 2, i // 2 + 1) for i in range(800)]
    sizes = Counter(r.file for r in got)
    assert len(sizes) > 20 and max(sizes.values()) < 80


def test_distinct_rows_are_compared_without_empty_results(spark):
    rows = [(1, D[0], 5, None, None), (1, D[0], 5, None, None), (1, D[0], 5, "g", D[2]), (2, D[8], 5, None, None)]
    found = stem.distinct_rows([_events(spark, rows)], _visits(spark))
    assert sorted((r.concept_id, r.unit_source_value or "", r.end_date or D[0]) for r in found.collect()) == [(5, "", D[0]), (5, "g", D[2])]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    keys = next(line for line in plan.splitlines() if "Aggregate [" in line)
    assert "_result#" in keys and "unit_source_value#" not in keys.split("], [")[0]


def test_values_dealt_by_day_are_moved_once(spark):
    kinds = {"patid": ("int", 1), "enttype": ("int", 1), "eventdate": ("date", D[0])}
    given = {c: kinds.get(c, ("string", "x")) for c in (*slots.VALUE_LAYOUT, "_entered")}
    row = spark.createDataFrame([tuple(v for _, v in given.values())] * 4, ", ".join(f"{c} {kind}" for c, (kind, _) in given.items()))
    values = slots.additional_values(row, by_day=True)
    assert values.count() == 1
    visits = spark.createDataFrame([(1, D[0])], "patid int, eventdate date").hint("merge")
    plan = values.join(visits, ["patid", "eventdate"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the values and the visits
