"""Iterative graph algorithms over edge DataFrames with ``src`` and ``dst`` columns.

Each iteration is a join and an aggregation. A few iterations run as one job, whose result is staged
in the shared directory. This truncates the query plan and limits recomputation after an executor
failure to one job. Each staged result is deleted as soon as the next one is complete.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from cabtrail.scratch import release, restage, stage

_STEPS_PER_JOB = 6
_MAX_SHORTCUT_PATHS = 1_500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest connected node ID.

    Uses the large-star/small-star algorithm of Kiveris et al. (2014). Each iteration halves long
    chains, so a path of n nodes converges in about log n iterations.
    """
    oriented_edges = stage(
        edges.filter("src != dst").selectExpr(
            "greatest(src, dst) AS high", "least(src, dst) AS low"
        )
    )
    while not _is_star_forest(oriented_edges):
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        min_neighbours = _find_min_neighbours(oriented_edges).withColumnRenamed(
            "high", "low"
        )
        rewired = oriented_edges.join(min_neighbours, "low", "left").selectExpr(
            "high", "least(low, lowest) AS low"
        )
        # Small-star: connect each node and its other smaller neighbours to its smallest neighbour.
        rewired = rewired.join(_find_min_neighbours(rewired), "high").selectExpr(
            "IF(low = lowest, high, low) AS high", "lowest AS low"
        )
        oriented_edges = restage(rewired.distinct(), oriented_edges)
    return oriented_edges.selectExpr("high AS node", "low AS component")


def greedy_matching(edges: DataFrame) -> DataFrame:
    """Select edges by ascending ``cost``, with at most one outgoing and one incoming per node.

    Greedy selection always includes edges that are cheapest at both endpoints, so each job selects
    all of them at once.
    """
    rank_out = row_number().over(Window.partitionBy("src").orderBy("cost", "dst"))
    rank_in = row_number().over(Window.partitionBy("dst").orderBy("cost", "src"))
    matched, ranked = [], edges.select("*")
    while not matched or not edges.isEmpty():
        edges = ranked = restage(
            edges.withColumn("is_mutual", rank_out + rank_in == 2), ranked
        )
        matched.append(stage(ranked.filter("is_mutual").select("src", "dst")))
        for endpoint in ("src", "dst"):
            edges = edges.join(matched[-1].select(endpoint), endpoint, "left_anti")
    release(ranked)
    return reduce(lambda a, b: a.union(b), matched)


def find_chain_heads(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a predecessor, with the ``head`` of its chain.

    The edges must form chains. Uses pointer jumping: each job quadruples the distance covered.
    """
    pointers = stage(
        edges.selectExpr("dst AS node", "src AS head", "false AS is_final")
    )
    while not pointers.filter("NOT is_final").isEmpty():
        updated = pointers
        ancestors = pointers.selectExpr("node AS head", "head AS further")
        for _ in range(3):
            updated = updated.join(ancestors, "head", "left").selectExpr(
                "node", "coalesce(further, head) AS head", "further IS NULL AS is_final"
            )
        pointers = restage(updated, pointers)
    return pointers.drop("is_final")


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``total`` edge ``cost`` from each ``source`` to each reachable ``node``."""
    # Zero-cost self-loops let paths end early and preserve each node's total across iterations.
    with_self_loops = edges.filter("cost IS NOT NULL").selectExpr(
        "stack(3, src, dst, cost, src, src, 0D, dst, dst, 0D) AS (src, dst, value)"
    )
    shortcuts, _ = _build_shortcut_edges(
        with_self_loops.distinct(), "min(a.value + b.value)"
    )
    distances = sources.selectExpr(
        "source", "source AS node", "0D AS total", "true AS improved"
    )
    while True:
        prev_distances = distances
        for _ in range(_STEPS_PER_JOB):
            distances = (
                distances.join(
                    shortcuts, expr("node = src AND (improved OR src = dst)")
                )
                .groupBy("source", col("dst").alias("node"))
                .agg(
                    expr("min(total + value) AS total"),
                    expr("min(IF(src = dst, total, NULL)) AS former"),
                )
                .selectExpr(
                    "source", "node", "total", "NOT total <=> former AS improved"
                )
            )
        distances = restage(distances, prev_distances)
        if distances.filter("improved").isEmpty():
            release(shortcuts)
            return distances.drop("improved")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with ``share`` as the transition probability.

    Scores are proportional to the solution of ``y = 1 + damping * inflow(y)``, which avoids a
    global sum over dangling nodes. A virtual node with an empty ID supplies the constant term.
    Each iteration scales the total error by ``damping``, so the iteration count is known up front.
    """
    transitions = edges.selectExpr(
        f"stack(4, src, dst, {damping}D * share, '', src, 1D, '', dst, 1D, '', '', 1D)"
        " AS (src, dst, value)"
    )
    shortcuts, hops = _build_shortcut_edges(
        transitions.distinct(), "sum(a.value * b.value)"
    )
    ranks = staged = shortcuts.filter("src = ''").selectExpr(
        "dst AS node", "value AS y"
    )
    for step in range(1, math.ceil(math.log(tolerance, damping) / hops)):
        if step % _STEPS_PER_JOB == 0:
            ranks = staged = restage(ranks, staged)
        contributions = ranks.join(shortcuts, expr("node = src")).groupBy(
            col("dst").alias("node")
        )
        ranks = contributions.agg(expr("sum(y * value) AS y"))
    ranks = restage(ranks.filter("node != ''"), staged, shortcuts)
    total = ranks.agg(F.sum("y")).first()[0]
    return ranks.select("node", (col("y") / total).alias("score"))


def _build_shortcut_edges(edges: DataFrame, agg_expr: str) -> tuple[DataFrame, int]:
    """Return multi-hop shortcut edges and the number of hops each represents.

    On small graphs, scheduling overhead dominates each iteration, so the hop count is doubled while
    the self-join remains cheap. Large graphs are left unchanged.
    """
    edges, hops = stage(edges), 1
    while hops < 16 and _count_two_hop_paths(edges) <= _MAX_SHORTCUT_PATHS:
        paths = edges.alias("a").join(edges.alias("b"), expr("a.dst = b.src"))
        shortcuts = paths.groupBy("a.src", "b.dst").agg(expr(agg_expr).alias("value"))
        edges, hops = restage(shortcuts, edges), 2 * hops
    return edges, hops


def _count_two_hop_paths(edges: DataFrame) -> int:
    endpoints = edges.selectExpr("stack(2, src, 1, dst, 0) AS (node, leaves)")
    path_counts = endpoints.groupBy("node").agg(
        expr("sum(leaves) * sum(1 - leaves) AS n")
    )
    return path_counts.agg(F.sum("n")).first()[0] or 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_checks = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return node_checks.filter("tangled").isEmpty()
