"""Block-partitioned Louvain community detection (Blondel et al., 2008) for weighted graphs."""

import sys
from collections import Counter, defaultdict
from itertools import count

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabtrail.operators.ordered import with_position
from cabtrail.scratch import stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_NODES = 512


def find_communities(edges: DataFrame, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community`` (the smallest member ID).

    Edges are treated as undirected and have string endpoints and an integer ``weight``. At each
    level, nodes are partitioned into blocks in ID order, which preserves geohash locality. Blocks
    are optimised in parallel: they share no community, so their modularity gains are exactly
    additive. Communities then become the next level's nodes, and the block boundaries shift.
    """
    adjacency = stage(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    )
    total_strength, n_nodes = adjacency.selectExpr(
        "sum(weight)", "count(DISTINCT src)"
    ).first()
    members = adjacency.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    members = members.withColumn("community", col("node"))

    def optimise_block(block: pd.DataFrame) -> pd.DataFrame:
        assignments = run_local_moves(
            zip(block.src, block.dst, block.weight.tolist()), total_strength
        )
        return pd.DataFrame(assignments.items(), columns=["community", "merged"])

    unchanged_levels = 0
    for level in count():
        blocks = with_position(
            adjacency.select("src").distinct(), [], ["src"]
        ).selectExpr(
            "src",
            f"(pos - 1 + {level % 2 * block_nodes // 2}) % {n_nodes} DIV {block_nodes} block",
        )
        merges = stage(
            adjacency.join(blocks, "src")
            .groupBy("block")
            .applyInPandas(optimise_block, "community STRING, merged STRING")
        )
        prev_n_nodes = n_nodes
        n_nodes = merges.where("community = merged").count()
        unchanged_levels = unchanged_levels + 1 if n_nodes == prev_n_nodes else 0
        if unchanged_levels == (1 if n_nodes <= block_nodes else 2):
            return members
        members = _relabel_communities(members, "community", merges)
        contracted = _relabel_communities(
            _relabel_communities(adjacency, "src", merges), "dst", merges
        )
        adjacency = stage(
            contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )


def run_local_moves(edges, total_strength: int) -> dict[str, str]:
    """Move a block's nodes to their best neighbouring community until modularity stops improving.

    ``edges`` holds every (node, neighbour, weight) tuple for those nodes, and ``total_strength`` is
    twice the whole graph's edge weight. Gains are compared as integers for deterministic results.
    """
    weights = defaultdict(Counter)
    for node, neighbour, weight in edges:
        weights[node][neighbour] += weight
    strength = {node: weights[node].total() for node in sorted(weights)}
    community = {node: node for node in strength}
    volume = dict(strength)
    moved = True
    while moved:
        moved = False
        for node, node_strength in strength.items():
            current = community[node]
            volume[current] -= node_strength
            weight_to = Counter({current: 0})
            for neighbour, weight in weights[node].items():
                if neighbour != node and neighbour in community:
                    weight_to[community[neighbour]] += weight
            best = max(
                (
                    weight_to[c] * total_strength - node_strength * volume[c],
                    c == current,
                    c,
                )
                for c in weight_to
            )[2]
            community[node] = best
            volume[best] += node_strength
            moved |= best != current
    min_node_by_label = {}
    return {
        node: min_node_by_label.setdefault(label, node)
        for node, label in community.items()
    }


def _relabel_communities(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "merged"), column)
    return joined.drop(column).withColumnRenamed("merged", column)
