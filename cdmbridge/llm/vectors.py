"""Near-duplicate vectors by an inverted multi-index.

Two codebooks, one for each half of a vector, form a grid of cells.  Every vector lies in one cell
and visits the nearest others, in order of their distance, leaving out those that cannot hold a
vector near enough.  How many it visits is set so that even the hardest neighbours, turned away by
the widest angle that still links, are met with the target recall.  All vectors that meet in a cell
are compared exactly.

Equal vectors are compared once.  Large groups of copies are found in a sample; the vectors within
half the angle of a group's centre all link with each other, so they are counted, not compared, and
whatever may link with them visits them.  Full cells are split into tiles, and a tile gives numbers
of links and few links that connect the same vectors, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbridge.llm.graph import components
from cdmbridge.llm.storage import stored

RECALL = 0.98
SAMPLE = 10_000  # vectors that the codebooks are fitted on, at most about
CELL = 500  # vectors in a cell, on average
TILE = 2_000
_MOST_CODES = 500
_MOST_VISITS = 64
_LARGE = 200  # a group that holds one in so many vectors is large


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Of length one; scaled first, so that squares neither vanish nor overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ codes.T + (codes**2).sum(1), 0)


def fit_codebook(points: np.ndarray, size: int, seed: int, rounds: int = 12) -> np.ndarray:
    """The centres of k-means clusters."""
    codes = points[np.random.default_rng(seed).permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        near = _distances(points, codes).argmin(axis=1)
        count = np.bincount(near, minlength=len(codes))
        order = np.argsort(near, kind="stable")
        used = np.flatnonzero(count)
        codes[used] = np.add.reduceat(points[order], (np.cumsum(count) - count)[used]) / count[used, None]
    return codes


def thin_out(kinds: np.ndarray, vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Of vectors that link with one of the same kind, only the first; and those whose half angle
    holds a large group."""
    alone, centre, free = np.zeros(len(kinds), bool), np.zeros(len(kinds), bool), np.ones(len(kinds), bool)
    for start in range(0, len(kinds), 1000):
        some = slice(start, start + 1000)
        near = np.where(kinds[some, None] == kinds, vectors[some] @ vectors.T, -1)
        held = (near >= _half_angle(threshold)).sum(axis=1)
        for i, (row, size) in enumerate(zip(near, held, strict=True), start):
            if free[i]:
                alone[i], centre[i] = True, size > max(10, len(kinds) / _LARGE)
                free[row >= threshold] = False
    return alone, centre


def _half_angle(threshold: float) -> float:
    return float(np.sqrt((1 + threshold) / 2)) + 1e-9


class MultiIndex:
    """The grid of two codebooks fitted on ``sample`` (unit vectors of some ``kinds``), and how far to look in it."""

    def __init__(self, kinds: np.ndarray, sample: np.ndarray, codes: int, threshold: float, recall: float = RECALL):
        alone, centre = thin_out(kinds, sample, threshold)
        self.group_kinds, self.groups = kinds[centre], sample[centre]
        sample = sample[alone]
        self.half, self.threshold, self.reach = sample.shape[1] // 2, threshold, 2 - 2 * threshold
        self.books = [fit_codebook(part, min(codes, len(sample)), i) for i, part in enumerate(self._halves(sample))]
        self.apart = [np.sqrt(_distances(b, b)) for b in self.books]
        self.visits = self._calibrate(sample[:2000], threshold, recall)

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def cells(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each vector in order of distance, its own first; -1 for
        cells that can't hold a vector within reach."""
        ranked = []
        for part, book, apart in zip(self._halves(vectors), self.books, self.apart, strict=True):
            away = _distances(part, book)
            order = np.argsort(away, axis=1, kind="stable")[:, :visits]
            away = np.take_along_axis(away, order, 1)
            between = apart[order[:, :1], order]
            border = np.divide(away - away[:, :1], 2 * between, out=np.zeros_like(away), where=between > 0)  # of the other code's region
            ranked.append((order, away, border**2))
        (code, away, border), (code2, away2, border2) = ranked
        # The cell of ranks i and j comes after all cells of lower ranks, so its place is (i + 1)(j + 1) at least.
        i, j = (x.ravel() for x in np.indices((code.shape[1], code2.shape[1])))
        i, j = i[(i + 1) * (j + 1) <= visits], j[(i + 1) * (j + 1) <= visits]
        order = np.argsort(away[:, i] + away2[:, j], axis=1, kind="stable")[:, :visits]
        cells = code[:, i] * len(self.books[1]) + code2[:, j]
        cells = np.where(border[:, i] + border2[:, j] <= self.reach + 1e-9, cells, -1)
        return np.take_along_axis(cells, order, 1)

    def places(self, kinds: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every place of each vector: (vector, cell, whether it lives there).  Large groups are cells
        below zero.  Two vectors meet at most once."""
        near = np.where(kinds[:, None] == self.group_kinds, vectors @ self.groups.T, -1)
        member = near >= _half_angle(self.threshold)
        own = np.where(member.any(axis=1), member.argmax(axis=1), -1) if len(self.groups) else np.full(len(vectors), -1)
        angle = 1.5 * np.arccos(self.threshold)
        who, group = np.nonzero((near >= np.cos(min(angle, np.pi)) - 1e-9) & (np.arange(len(self.groups)) > own[:, None]))
        loose = np.flatnonzero(own < 0)
        cells = self.cells(vectors[loose], self.visits)
        row, rank = np.nonzero((cells > cells[:, :1]) | (np.arange(cells.shape[1]) == 0))
        inside = np.flatnonzero(own >= 0)
        return (np.concatenate([loose[row], inside, who]), np.concatenate([cells[row, rank], -1 - own[inside], -1 - group]),
                np.concatenate([rank == 0, np.ones(len(inside), bool), np.zeros(len(who), bool)]))

    def _calibrate(self, sample: np.ndarray, threshold: float, recall: float) -> int:
        """The visits that find the share ``recall`` of neighbours at just ``threshold``, which lie
        in random directions.  Of two cells, only the vectors of the lower-numbered visit the other."""
        aside = np.random.default_rng(0).normal(size=sample.shape)
        aside = _unit(aside - (aside * sample).sum(1, keepdims=True) * sample)
        other = threshold * sample + np.sqrt(1 - threshold**2) * aside
        own, near = self.cells(sample, _MOST_VISITS), self.cells(other, _MOST_VISITS)
        swap = own[:, 0] > near[:, 0]
        visited, sought = np.where(swap[:, None], near, own), np.where(swap, own[:, 0], near[:, 0])
        met = visited == sought[:, None]
        found = np.cumsum(np.bincount(met.argmax(1)[met.any(1)], minlength=met.shape[1])) / len(sample)
        return int(np.searchsorted(found, recall)) + 1


def connect(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a matrix of links between rows and columns: the least column that each row, and each
    column, is connected with; columns without links stay alone, rows without links get -1."""
    column = np.arange(linked.shape[1])
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    while True:
        order = np.argsort(column, kind="stable")
        row = np.where(rows, column[order][linked[:, order].argmax(axis=1)], -1)
        order = np.argsort(np.where(rows, row, len(column)), kind="stable")
        least = np.where(columns, np.minimum(column, row[order][linked[order].argmax(axis=0)]), column)
        if (least == column).all():
            return row, column
        column = least


def _compare(threshold: float):
    """Compares the visitors of a tile with its residents and, where the first visitors are, the
    residents with each other: (node, other, links), where ``other`` is connected with ``node``."""
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        cell, part = key[1].as_py(), key[3].as_py()
        lives = table["lives"].to_numpy()
        vectors = _unit(table["vector"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(lives), -1))
        node, weight = table["node"].to_numpy(), table["weight"].to_numpy()
        residents, visitors, out = np.flatnonzero(lives), np.flatnonzero(~lives), []
        if len(residents) and len(visitors):
            linked = vectors[visitors] @ vectors[residents].T >= threshold
            row, column = connect(linked)
            met, seen = row >= 0, linked.any(axis=0)
            out += [(node[visitors[met]], node[residents[row[met]]], linked[met] @ weight[residents]),
                    (node[residents[seen]], node[residents[column[seen]]], weight[visitors] @ linked[:, seen])]
        if len(residents) and cell >= 0 and part == 0:
            linked = vectors[residents] @ vectors[residents].T >= threshold
            np.fill_diagonal(linked, False)
            row, _ = connect(linked)
            met = row >= 0
            out.append((node[residents[met]], node[residents[row[met]]], linked[met] @ weight[residents]))
        columns = [np.concatenate([np.zeros(0, np.int64), *[x[i] for x in out]]) for i in range(3)]
        return pa.table(dict(zip(("node", "other", "links"), columns, strict=True)))

    return compare


def _links(different: DataFrame, threshold: float, recall: float, cell: int, tile: int) -> DataFrame:
    """(node, other, links) for the rows (kind, node, weight, vector), all of one width: the links
    of ``node`` are the sum over its rows, and the pairs (node, other) connect what is linked."""
    total = different.count()
    share = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE / max(total, 1)))
    sample = different.filter(share).select("kind", "vector").toArrow()
    if not sample.num_rows:  # of a handful of vectors, chosen by hash, none may be in the sample
        sample = different.select("kind", "vector").limit(1).toArrow()
    vectors = _unit(np.array(sample["vector"].to_pylist(), float).reshape(sample.num_rows, -1)) if total else np.ones((1, 2)) / 2**0.5
    kinds = np.array(sample["kind"].to_pylist() if total else [""], object)
    codes = min(max(1, round((total / cell) ** 0.5)), _MOST_CODES)
    sent = different.sparkSession.sparkContext.broadcast(MultiIndex(kinds, vectors, codes, threshold, recall))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                some = batch.slice(at, 2048)
                vectors = _unit(some["vector"].flatten().to_numpy().astype(float).reshape(some.num_rows, -1))
                who, cells, lives = sent.value.places(np.array(some["kind"].to_pylist(), object), vectors)
                rows = some.take(pa.array(who))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells, pa.int64()), pa.array(lives)], [*rows.schema.names, "cell", "lives"])

    kind_of_vector = different.schema["vector"].dataType.simpleString()
    placed = different.select("kind", "node", "weight", "vector").mapInArrow(
        place, f"kind string, node bigint, weight bigint, vector {kind_of_vector}, cell bigint, lives boolean")
    sizes = placed.groupBy("kind", "cell").agg(F.count_if("lives").alias("residents"), F.count_if(~F.col("lives")).alias("visitors"))
    # The residents of a cell of several tiles also visit the tiles after their own.
    full = sizes.filter((F.col("residents") > tile) | (F.col("visitors") > 4 * tile)).select(
        "kind", "cell", F.ceil(F.greatest("residents", F.lit(1)) / tile).alias("tiles"),
        F.ceil(F.greatest(F.col("visitors") + F.when(F.col("residents") > tile, F.col("residents")).otherwise(0), F.lit(1)) / (4 * tile)).alias("parts"))
    spread = placed.join(full, ["kind", "cell"], "left").fillna(1, ["tiles", "parts"])
    own_tile, own_part = F.pmod(F.xxhash64("node"), "tiles"), F.pmod(F.xxhash64("node", F.lit(1)), "parts")
    at = lambda tiles, parts, lives: F.transform(tiles, lambda t: F.struct(t.alias("tile"), parts.alias("part"), F.lit(lives).alias("lives")))
    home = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
                       lambda p: F.struct(own_tile.alias("tile"), p.alias("part"), F.lit(True).alias("lives")))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)
    later = F.when(F.col("cell") >= 0, F.filter(every, lambda t: t > own_tile)).otherwise(F.array().cast("array<bigint>"))
    tiles = spread.select("kind", "cell", "node", "weight", "vector", F.explode(
        F.when(F.col("lives"), F.concat(home, at(later, own_part, False))).otherwise(at(every, own_part, False))).alias("at"))
    compared = tiles.select("kind", "cell", "at.tile", "at.part", "at.lives", "node", "weight", "vector").groupBy(
        "kind", "cell", "tile", "part").applyInArrow(_compare(threshold), "node bigint, other bigint, links bigint")
    members = placed.filter("cell < 0 and lives").select("kind", "cell", "node", "weight")
    groups = members.groupBy("kind", "cell").agg(F.min("node").alias("other"), F.sum("weight").alias("all"))  # few, see _LARGE
    return compared.unionByName(members.join(F.broadcast(groups), ["kind", "cell"]).select(
        "node", "other", (F.col("all") - F.col("weight")).alias("links")))


def near_vectors(vectors: DataFrame, threshold: float, recall: float = RECALL, cell: int = CELL, tile: int = TILE) -> DataFrame:
    """For each row (vec_id, label, embedding) the number of other rows with the same label and a
    cosine of ``threshold`` (above 0) or more, n_links, and the least id that a chain of such links
    reaches, component_id.

    Vectors that are null, empty or zero, or hold a null, infinite or undefined number, link with
    nothing, and so do rows without a label or an id, and vectors of unequal length.  Repeated rows
    link with each other.
    """
    kind = vectors.schema["embedding"].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    own = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                         F.col("embedding").cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    own = own.select("vec_id", F.when(usable, F.struct(
        F.concat_ws(":", F.size("vector"), "label").alias("kind"), F.xxhash64("vector").alias("hash"),
        F.xxhash64(F.lit(1), "vector").alias("hash2"))).alias("key"), "vector")
    different = stored(own.filter("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight"), F.any_value("vector").alias("vector")), "different-vectors")
    width = different.agg(F.max(F.size("vector"))).first()[0] or 0
    wide = different.select("key.kind", "node", "weight", F.concat(
        "vector", F.array_repeat(F.lit(0).cast(kind[6:-1]), F.lit(width) - F.size("vector"))).alias("vector"))
    links = stored(_links(wide, threshold, recall, cell, tile), "vector-links")
    joined = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = different.select("key", "node", "weight").join(counts, "node", "left").join(joined, "node", "left")
    known = known.select("key", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id"))
    return own.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
