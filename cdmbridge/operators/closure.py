"""Transitive closure of a directed graph by iterated joins.

Each round joins the pairs reachable by walks of exactly k edges with the edges,
giving walks of k + 1 edges.  Each round's pairs are checkpointed, so lineage stays
short however deep the graph is.  On an acyclic graph the loop ends when the
frontier is empty, and the longest walk between two nodes is their longest path.

In a graph with cycles, nodes that reach each other form a group.  A path never returns
to a group it has left, so paths are listed only within groups; between them, the
fewest and most edges add up as they do without cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transitive_closure(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Pairs (``descendant``, ``ancestor``) joined by one or more edges, with
    ``min_levels`` and ``max_levels``: the fewest and most edges on a simple path.

    A round is one checkpointed join plus two reads of its result (is it empty, does
    it hold a pair (x, x)).  On an acyclic graph every walk is a simple path, so the
    rounds need only the distinct pairs reached at each length.  When a pair (x, x)
    shows a cycle, :func:`_levels_with_cycles` starts anew.  The rounds are united once
    at the end.  An edge from a node to itself lies on no simple path.
    """
    step = edges.select(F.col(child).alias("_via"), F.col(parent).alias("ancestor")).distinct().checkpoint()
    frontier = step.select(F.col("_via").alias("descendant"), "ancestor")
    rounds = [frontier.select("descendant", "ancestor", F.lit(1).alias("level"))]
    level = 1
    while True:
        level += 1
        reach = frontier.select("descendant", F.col("ancestor").alias("_via"))
        nxt = reach.join(step, "_via").select("descendant", "ancestor").distinct().checkpoint()
        if nxt.isEmpty():
            break
        if not nxt.filter(F.col("descendant") == F.col("ancestor")).isEmpty():
            return _levels_with_cycles(step)
        rounds.append(nxt.select("descendant", "ancestor", F.lit(level).alias("level")))
        frontier = nxt
    return _summarise(_union(rounds))


def descendants(edges: DataFrame, roots: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Pairs (``descendant``, ``root``) for each of ``roots`` (one column) and every node that
    has it as an ancestor, the root itself included.

    Walks down from the roots, one checkpointed join per level, so what lies above or beside
    them is never visited.  Pairs found before are left out, which ends the walk on a cycle.
    """
    step = edges.select(F.col(child).alias("_node"), F.col(parent).alias("_via")).distinct()
    root = F.col(roots.columns[0])
    frontier = roots.select(root.alias("descendant"), root.alias("root")).distinct().checkpoint()
    found = frontier
    while not frontier.isEmpty():
        below = frontier.withColumnRenamed("descendant", "_via").join(step, "_via").select(
            F.col("_node").alias("descendant"), "root").distinct()
        frontier = below.join(found, ["descendant", "root"], "left_anti").checkpoint()
        found = found.unionByName(frontier)
    return found


def _levels_with_cycles(step: DataFrame) -> DataFrame:
    """The result of :func:`transitive_closure` for edges (``_via``, ``ancestor``) with cycles."""
    edge = ["_via", "ancestor"]
    step = step.filter(F.col("_via") != F.col("ancestor"))
    between = step.select("_via").intersect(step.select("ancestor"))  # only these can lie on a cycle
    below = descendants(step, between, *edge)
    back = below.select(F.col("descendant").alias("ancestor"), F.col("root").alias("_via"))
    mutual = below.select(F.col("descendant").alias("_via"), F.col("root").alias("ancestor")).join(back, edge, "left_semi")
    inner = step.join(mutual, edge, "left_semi").checkpoint()
    crossing = step.join(inner, edge, "left_anti").select(*edge, F.lit(1).alias("min_levels"), F.lit(1).alias("max_levels"))
    within = _summarise(_simple_path_levels(inner)).checkpoint()

    def then(first: DataFrame, second: DataFrame) -> DataFrame:
        """Paths of ``first`` that go on with one of ``second``."""
        ends = second.select(F.col(second.columns[0]).alias("_at"), F.col("ancestor").alias("_to"),
                             F.col("min_levels").alias("_min"), F.col("max_levels").alias("_max"))
        return first.join(ends, F.col("ancestor") == F.col("_at")).groupBy(first.columns[0], F.col("_to").alias("ancestor")).agg(
            F.min(F.col("min_levels") + F.col("_min")).alias("min_levels"), F.max(F.col("max_levels") + F.col("_max")).alias("max_levels"))

    # One edge to another group, and from there perhaps a path within it.
    hops = _widest(crossing.unionByName(then(crossing, within))).checkpoint()
    frontier = _widest(hops.withColumnRenamed("_via", "descendant").unionByName(then(within, hops))).checkpoint()
    rounds = [within]
    while not frontier.isEmpty():
        rounds.append(frontier)
        frontier = then(frontier, hops).checkpoint()
    return _widest(_union(rounds))


def _widest(levels: DataFrame) -> DataFrame:
    return levels.groupBy(*levels.columns[:2]).agg(F.min("min_levels").alias("min_levels"), F.max("max_levels").alias("max_levels"))


def _simple_path_levels(step: DataFrame) -> DataFrame:
    """(descendant, ancestor, level) for every simple path, found by extending paths
    only to nodes they have not visited.  Paths that visited the same set of nodes
    and stand at the same node have the same extensions, so one of them is kept;
    every round adds a node to each set, so the loop ends."""
    frontier = step.select(
        F.col("_via").alias("descendant"), "ancestor",
        F.array_sort(F.array(F.col("_via"), F.col("ancestor"))).alias("visited"),
    ).filter(F.col("descendant") != F.col("ancestor")).distinct().checkpoint()
    rounds = [frontier]
    while True:
        reach = frontier.select("descendant", F.col("ancestor").alias("_via"), "visited")
        nxt = (reach.join(step, "_via")
               .filter(~F.array_contains(F.col("visited"), F.col("ancestor")))
               .select("descendant", "ancestor",
                       F.array_sort(F.concat(F.col("visited"), F.array(F.col("ancestor")))).alias("visited"))
               .distinct().checkpoint())
        if nxt.isEmpty():
            break
        rounds.append(nxt)
        frontier = nxt
    return _union(rounds).select("descendant", "ancestor", (F.size("visited") - 1).alias("level"))


def _summarise(levels: DataFrame) -> DataFrame:
    return levels.groupBy("descendant", "ancestor").agg(
        F.min("level").alias("min_levels"), F.max("level").alias("max_levels")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
