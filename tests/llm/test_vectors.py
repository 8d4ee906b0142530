"""Near-duplicate vectors against comparison of all pairs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from cdmbridge.llm import vectors

LINKED = 0.93


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Links and least connected id of every usable row (id, label, vector)."""
    kinds, links, group = defaultdict(list), {}, {row[0]: row[0] for row in rows}
    for i, label, vector in rows:
        kinds[label, len(vector)].append((i, np.array(vector) / np.linalg.norm(vector)))
    near = []
    for own in kinds.values():
        ids, points = [i for i, _ in own], np.array([v for _, v in own])
        linked = points @ points.T >= LINKED
        links |= dict(zip(ids, (linked.sum(1) - 1).tolist()))
        near += [(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked))]
    changed = True
    while changed:
        changed = False
        for a, b in near:
            if group[b] < group[a]:
                group[a], changed = group[b], True
    return {i: (links[i], group[i]) for i in links}


def made_up(rng: np.random.Generator) -> list[tuple]:
    """Loose points, copies with noise of all strengths, and one large group of near copies."""
    centres = rng.normal(size=(200, 8))
    rows = []
    for i in range(900):
        centre = centres[3 if i >= 500 else rng.integers(200)]
        rows.append((i, 7 if i >= 500 else i % 2, (centre + rng.normal(size=8) * rng.choice([0, 0.05, 0.3])).tolist()))
    return rows


def found(spark, rows: list[tuple], **settings) -> dict[int, tuple[int, int]]:
    frame = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").repartition(5)
    return {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(frame, LINKED, **settings).collect()}


def test_recall_and_exactness(spark):
    rows = made_up(np.random.default_rng(1))
    want = expected(rows)
    for settings in ({}, {"cell": 20, "tile": 30}):  # one cell; many, some of several tiles
        got = found(spark, rows, **settings)
        assert got.keys() == want.keys()
        assert all(got[i][0] <= want[i][0] for i in want)
        assert sum(n for n, _ in got.values()) >= 0.97 * sum(n for n, _ in want.values())
        assert sum(got[i][1] == want[i][1] for i in want) >= 0.97 * len(want)


def test_odd_vectors(spark):
    rows = [(1, 7, None), (2, 7, []), (3, 7, [0.0, 0.0]), (4, 7, [float("nan"), 1.0]), (5, 7, [1.0, None]), (6, 7, [float("inf"), 1.0]),
            (7, None, [1.0, 2.0]), (8, 7, [1.0, 2.0]), (9, 7, [2.0, 4.0]), (10, 7, [1.0, 2.0, 0.0]), (11, 8, [1.0, 2.0]),
            (12, 7, [1e200, 2e200]), (12, 7, [1e200, 2e200])]
    alone = {i: (0, i) for i in (1, 2, 3, 4, 5, 6, 7, 10, 11)}
    assert found(spark, rows) == alone | {8: (3, 8), 9: (3, 8), 12: (3, 8)}
    assert found(spark, []) == {}


def test_connect_joins_chains():
    linked = np.array([[0, 1, 1, 0, 0], [0, 0, 1, 1, 0], [0, 0, 0, 0, 0]], bool)
    row, column = vectors.connect(linked)
    assert row.tolist() == [1, 1, -1]
    assert column.tolist() == [0, 1, 1, 1, 4]
