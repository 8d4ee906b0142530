"""Generic operators against brute-force versions on small rows built here,
including odd rows (NULL keys and starts, repeats, ends before starts, one hot key)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cdmbridge.operators import closure
from cdmbridge.operators import assign_ids, descendants, merge_intervals, most_frequent, small_table, transitive_closure

D0 = dt.date(2020, 1, 1)


def _brute_spans(rows, gap):
    """Spans per key by sorting each key's intervals and sweeping."""
    by_key = {}
    for key, start, end in rows:
        if key is None or start is None:
            continue
        by_key.setdefault(key, []).append((start, max(end, start) if end else start))
    out = set()
    for key, items in by_key.items():
        items.sort()
        cur_start, cur_end, count, days = None, None, 0, set()
        for start, end in items:
            if cur_start is not None and start <= cur_end + dt.timedelta(days=gap):
                cur_end = max(cur_end, end)
                count += 1
                days.add(start)
            else:
                if cur_start is not None:
                    out.add((key, cur_start, cur_end, count, len(days)))
                cur_start, cur_end, count, days = start, end, 1, {start}
        out.add((key, cur_start, cur_end, count, len(days)))
    return out


def test_merge_intervals_matches_sweep(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        key = rng.choice([1, 2, 3, None]) if rng.random() < 0.1 else 7  # key 7 holds most rows
        start = D0 + dt.timedelta(days=rng.randint(0, 400)) if rng.random() > 0.05 else None
        end = start + dt.timedelta(days=rng.randint(-3, 40)) if start and rng.random() > 0.1 else None
        rows.append((key, start, end))
    rows += rows[:20]  # exact repeats
    df = spark.createDataFrame(rows, "k int, s date, e date")
    got = {tuple(r) for r in merge_intervals(df, ["k"], "s", "e", 30).select(
        "k", "span_start", "span_end", "interval_count", "day_count").collect()}
    assert got == _brute_spans(rows, 30)


def test_gap_of_exactly_thirty_days_merges(spark):
    df = spark.createDataFrame([(1, D0, D0), (1, D0 + dt.timedelta(days=30), D0 + dt.timedelta(days=31)),
                                (1, D0 + dt.timedelta(days=62), D0 + dt.timedelta(days=62))], "k int, s date, e date")
    spans = merge_intervals(df, ["k"], "s", "e", 30).orderBy("span_start").collect()
    assert [(r.span_start, r.span_end) for r in spans] == [
        (D0, D0 + dt.timedelta(days=31)), (D0 + dt.timedelta(days=62), D0 + dt.timedelta(days=62))]


def test_assign_ids_are_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.choice([5] * 8 + [1, 2, 3]), rng.randint(0, 50), rng.choice(["a", "b", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "p long, d int, x string").repartition(7)
    got = assign_ids(df, "p", ["d"]).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.id)
    keys = [(r.p, r.d, r.x is None, r.x or "") for r in ordered]
    assert keys == sorted(keys)


def test_assign_ids_previous_links_same_person(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (2, 5), (1, 2), (3, 1)], "p long, d int")
    got = {(r.p, r.d): (r.id, r.prev) for r in assign_ids(df, "p", ["d"], previous_col="prev").collect()}
    assert got[(1, 1)] == (1, None) and got[(1, 2)] == (2, 1) and got[(1, 3)] == (3, 2)
    assert got[(2, 5)] == (4, None) and got[(3, 1)] == (5, None)


def test_previous_rows_across_partitions(spark):
    """One person has most rows, so their rows span partitions; others, and NULL, have few."""
    rng = random.Random(6)
    rows = [(rng.choice([7] * 12 + [1, 8, None]), i) for i in range(3000)]
    df = assign_ids(spark.createDataFrame(rows, "p long, d int").repartition(9), "p", ["d"], previous_col="prev")
    assert "Window" not in df._jdf.queryExecution().toString()
    got = sorted(df.collect(), key=lambda r: r.id)
    before = {}
    for r in got:
        assert r.prev == before.get(r.p)
        before[r.p] = r.id
    assert assign_ids(df.select("p", "d").limit(0), "p", ["d"], previous_col="prev").columns == ["id", "p", "d", "prev"]


def _brute_closure(edges):
    nodes = {n for e in edges for n in e}
    parents = {}
    for c, p in edges:
        parents.setdefault(c, set()).add(p)
    out = {}

    def walk(start, node, seen, length):
        for p in parents.get(node, ()):
            if p in seen:
                continue
            lo, hi = out.get((start, p), (length + 1, length + 1))
            out[(start, p)] = (min(lo, length + 1), max(hi, length + 1))
            walk(start, p, seen | {p}, length + 1)

    for n in nodes:
        walk(n, n, {n}, 0)
    return {(d, a, lo, hi) for (d, a), (lo, hi) in out.items() if d != a}


def test_closure_on_a_dag_with_two_paths(spark):
    edges = [(1, 2), (2, 3), (1, 3), (3, 4), (5, 4), (1, 2)]
    df = spark.createDataFrame(edges, "child int, parent int")
    got = {tuple(r) for r in transitive_closure(df).select("descendant", "ancestor", "min_levels",
                                                            "max_levels").collect()}
    assert got == _brute_closure(set(edges))


def test_closure_with_a_cycle_uses_simple_paths(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5)]
    df = spark.createDataFrame(edges, "child int, parent int")
    got = {tuple(r) for r in transitive_closure(df).filter(F.col("descendant") != F.col("ancestor")).select(
        "descendant", "ancestor", "min_levels", "max_levels").collect()}
    assert got == _brute_closure(set(edges))


def _levels(df):
    return {tuple(r) for r in transitive_closure(df).select("descendant", "ancestor", "min_levels", "max_levels").collect()}


def test_closure_of_random_graphs(spark):
    rng = random.Random(8)
    for nodes, edges in ((7, 9), (12, 14)):
        some = [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(edges)] + [(3, 4), (4, 3), (5, 5)]
        assert _levels(spark.createDataFrame(some, "child int, parent int")) == _brute_closure(set(some))


def test_paths_are_listed_only_within_cycles(spark, monkeypatch):
    """A ladder of 8 steps, each with two ways, has 256 paths from end to end; beside it is a cycle of three."""
    ladder = [e for i in range(0, 24, 3) for e in ((i, i + 1), (i, i + 2), (i + 1, i + 3), (i + 2, i + 3))]
    cycle = [(100, 101), (101, 102), (102, 100), (0, 100)]
    listed, paths = [], closure._simple_path_levels
    monkeypatch.setattr(closure, "_simple_path_levels", lambda step: listed.append(step.count()) or paths(step))
    assert _levels(spark.createDataFrame(ladder + cycle, "child int, parent int")) == _brute_closure(set(ladder + cycle))
    assert listed == [3]


def test_descendants_of_roots_only(spark):
    """With a cycle, a shared node, a root under another and one without edges."""
    edges = [(1, 2), (2, 3), (3, 1), (4, 3), (4, 9), (9, 10), (3, 8), (1, 2)]
    df = spark.createDataFrame(edges, "child int, parent int")
    roots = spark.createDataFrame([(3,), (9,), (10,), (77,)], "id int")
    got = sorted(map(tuple, descendants(df, roots).collect()))
    expected = {(d, a) for d, a, *_ in _brute_closure(set(edges)) if a in (3, 9, 10)} | {(r, r) for r in (3, 9, 10, 77)}
    assert got == sorted(expected)


def test_most_frequent_breaks_ties_by_lowest(spark):
    df = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (1, 10), (2, 7), (2, None)], "k int, v int")
    got = {r.k: r.v for r in most_frequent(df, ["k"], "v").collect()}
    assert got[1] == 10 and got[2] == 7


def test_small_table_broadcasts_only_under_the_bound(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    joined = big.join(small_table(df, 100), "k")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 10
    assert small_table(df, 5).count() == 10
