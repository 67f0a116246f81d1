"""Approximate nearest neighbour search by inner product, using sharded vantage-point trees.

Vectors are hash-partitioned by id into shards, and queries into blocks, so partitions stay balanced
even if one vector makes up a third of the table. Each task searches one shard for one query block
and emits only its top k results per query for merging.

Each shard is replicated once per block and each block once per shard, so on large tables both are
made as large as a task can hold.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from cabtrail.functions.tiles import explode_range
from cabtrail.llm.arrays import run_starts
from cabtrail.llm.vantage_tree import (
    VantagePointTree,
    TreeSearch,
    split_into_norm_bands,
    build_tree_layout,
)
from cabtrail.llm.vectors import to_matrix, deduplicate_embeddings
from cabtrail.scratch import short_lived, stage

# Maximum total vector components per shard or block (32 MB as doubles).
MAX_COMPONENTS = 1 << 22
_MAX_SINGLE_SHARD_ROWS = 2_048
_QUERY_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid vectors, each with its ``shard``, ``tree``, ``slot`` and ``radius``."""

    rows: DataFrame
    n_shards: int


def build_index(embeddings: DataFrame, shard_rows: int = 65_536) -> VectorIndex:
    """Index every ``embedding`` by its ``vec_id``.

    Shard size grows with the square root of the row count, so small tables are also processed in
    parallel. It is capped at roughly ``shard_rows`` rows and ``MAX_COMPONENTS`` components.

    Rows are excluded if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector.
    """
    n_rows, n_shards = _count_rows_and_partitions(embeddings, "embedding", shard_rows)
    n_shards = max(n_shards, math.ceil(math.sqrt(n_rows / _MAX_SINGLE_SHARD_ROWS)))
    vectors = _get_valid_vectors(embeddings).withColumn(
        "shard", _hash_partition_id(n_shards)
    )

    def build_trees(shard: pa.Table) -> pa.Table:
        shard, trees = shard.sort_by("vec_id"), []
        matrix = to_matrix(shard["vector"])
        for tree_id, rows in enumerate(split_into_norm_bands(matrix)):
            order, radii = build_tree_layout(matrix[rows])
            columns = dict(zip(shard.column_names, shard.take(rows[order]).columns))
            positions = {
                "tree": np.full(len(rows), tree_id),
                "slot": np.arange(len(rows)),
            }
            trees.append(pa.table(columns | positions | {"radius": radii}))
        return pa.concat_tables(trees)

    tree_fields = StructType.fromDDL("tree BIGINT, slot BIGINT, radius DOUBLE")
    schema = StructType([*vectors.schema, *tree_fields])
    trees = vectors.groupBy("dims", "shard").applyInArrow(build_trees, schema)
    return VectorIndex(stage(trees), n_shards)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    relaxation: float = 2.0,
    block_rows: int = 65_536,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. The score is the inner
    product in double precision, with ties broken by the smaller id. A subtree is pruned if
    ``relaxation`` times its distance lower bound exceeds the current k-th best distance. A value of
    1 gives exact search; otherwise each distance is within that factor of the exact result.

    Queries are validated and deduplicated like index rows. Each is compared with vectors of the
    same dimension, excluding the one with its own id, and returns fewer than ``k`` rows if there
    are too few of them. Empty input produces empty output.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("Both k and the relaxation must be at least 1")
    queries = stage(_get_valid_vectors(queries))
    _, n_blocks = _count_rows_and_partitions(queries, "vector", block_rows)
    query_blocks = queries.withColumn("block", _hash_partition_id(n_blocks))
    query_blocks = query_blocks.withColumn(
        "shard", explode_range("0L", f"{index.n_shards - 1}L")
    )
    trees = index.rows.withColumn("block", explode_range("0L", f"{n_blocks - 1}L"))
    group_keys = ("dims", "shard", "block")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        trees.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, relaxation),
            "query_id BIGINT, vec_id BIGINT, score DOUBLE",
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def tune_relaxation(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    factors: Sequence[float] = (2.0, 1.5, 1.2),
    min_recall: float = 0.97,
    max_queries: int = 200,
) -> float:
    """Return the first of ``factors`` that achieves ``min_recall``, or 1 if none does.

    Recall depends on the data, so it is measured against exact search on a hash-based sample of
    about ``max_queries`` queries.
    """
    sample = queries.filter(
        _hash_partition_id(max(math.ceil(queries.count() / max_queries), 1)) == 0
    )

    def collect_neighbours(factor: float) -> set[tuple]:
        with short_lived():
            return set(
                search(index, sample, k, factor).select("query_id", "vec_id").collect()
            )

    exact = collect_neighbours(1.0)
    return next(
        (
            f
            for f in factors
            if len(collect_neighbours(f) & exact) >= min_recall * len(exact)
        ),
        1.0,
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, relaxation: float
) -> pa.Table:
    """Return the shard's top ``k`` results for each query in the block, searching in batches."""
    if not (len(shard) and len(block)):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    shard = shard.sort_by([("tree", "ascending"), ("slot", "ascending")])
    columns = (
        shard["vec_id"].to_numpy(),
        to_matrix(shard["vector"]),
        shard["radius"].to_numpy(),
    )
    bounds = pairwise([*run_starts(shard["tree"].to_numpy()), len(shard)])
    trees = [
        VantagePointTree(*(column[start:end] for column in columns))
        for start, end in bounds
    ]

    def search_batch(queries: pa.Table) -> pa.Table:
        query_ids = queries["vec_id"].to_numpy()
        top_k = TreeSearch(query_ids, to_matrix(queries["vector"]), k, relaxation)
        for tree in trees:
            top_k.visit(tree)
        hits = np.nonzero(top_k.scores > -np.inf)
        return pa.table(
            {
                "query_id": query_ids[hits[0]],
                "vec_id": top_k.found[hits],
                "score": top_k.scores[hits],
            }
        )

    starts = range(0, len(block), _QUERY_BATCH_SIZE)
    return pa.concat_tables(
        search_batch(block.slice(start, _QUERY_BATCH_SIZE)) for start in starts
    )


def _count_rows_and_partitions(
    df: DataFrame, vector_col: str, max_rows: int
) -> tuple[int, int]:
    """Count the rows and the partitions needed to respect ``max_rows`` and ``MAX_COMPONENTS``."""
    n_rows, n_components = df.agg(count("*"), F.sum(array_size(vector_col))).first()
    return n_rows, math.ceil(
        max(n_rows / max_rows, (n_components or 0) / MAX_COMPONENTS, 1)
    )


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return deduplicate_embeddings(embeddings).filter("vector IS NOT NULL")


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))
