"""Tests for embedding deduplication and nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest
from corpus_support import (
    EMBEDDING_SCHEMA,
    load_sample_rows,
    reference_connected_components,
    with_colliding_columns,
)
from support import get_data_dir, create_df, collect_sorted_tuples

from cabtrail.llm import queries
from cabtrail.llm.embedding_dedup import find_near_duplicate_vectors
from cabtrail.llm.nearest import MAX_COMPONENTS, build_index, search, tune_relaxation
from cabtrail.llm.sketches import KEY_BITS, plan_passes
from cabtrail.llm.vantage_tree import VantagePointTree, TreeSearch, build_tree_layout

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    *([value] + [1.0] * 15 for value in (None, math.nan, -math.inf)),
]


def embeddings(rows):
    return with_colliding_columns(create_df(rows, EMBEDDING_SCHEMA))


def make_clusters(seed: int, cluster_specs: list[tuple[int, float]]) -> np.ndarray:
    """Generate a Gaussian cluster for each ``(size, spread)`` pair and shuffle the vectors."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=16) + spread * rng.normal(size=(n, 16))
        for n, spread in cluster_specs
    ]
    return (
        rng.permutation(np.concatenate(clusters)).astype(np.float32).astype(np.float64)
    )


def find_exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[tuple]:
    scores = (vectors * vectors[query_id]).sum(axis=1)
    top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_id][:k]
    return [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, 1)]


# The last window size covers the whole table, so each pair must be found exactly once even with few passes.
@pytest.mark.parametrize("window, miss_rate", [(4, 1e-6), (256, 1e-6), (1024, 0.1)])
def test_duplicate_counts_and_components_match_brute_force(window, miss_rate):
    cluster_specs = [
        (250, 0.03),
        (120, 0.25),
        (60, 0.17),
        (30, 0.0),
        *[(3, 0.25)] * 60,
        (150, 5.0),
    ]
    vectors = make_clusters(8, cluster_specs)
    labels = np.arange(len(vectors)) % 5 // 4
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result = find_near_duplicate_vectors(
        embeddings(rows), window=window, miss_rate=miss_rate
    )
    assert collect_sorted_tuples(result) == [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in components
    ]


def test_invalid_or_incomparable_vectors_have_no_duplicates():
    ones = [1.0] * 16
    singletons = [
        (None, ones, 1),
        *((i, v, 1) for i, v in enumerate(INVALID_VECTORS * 2)),
    ]
    singletons += [
        (20, ones, None),
        (21, ones, None),
        (22, ones, 2),
        (23, [1.0] * 3, 1),
    ]
    duplicates = [
        (30, ones, 1),
        (30, ones, 1),
        (31, [3e38] * 16, 1),
        (32, [1e-40] * 16, 1),
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(embeddings(singletons + duplicates))
    ) == [
        *((i, 0, i, True) for i, _, _ in singletons),
        *((i, 2, 30, i == 30) for i in (30, 31, 32)),
    ]


@pytest.mark.parametrize("n_rows", [1, 10**4, 10**9])
def test_planned_passes_meet_target_miss_rate_at_any_scale(n_rows):
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(20_000, 64, 2))).Q
    passes = plan_passes(n_rows, 0.93, window=256, miss_rate=0.01, seed=0)
    sign_bits = passes.sides(
        np.concatenate([axes[:, :, 0], axes @ [0.93, math.sqrt(1 - 0.93**2)]])
    )
    sketches = np.packbits(sign_bits, axis=1)
    buckets = passes.keys(sketches, range(len(passes.orders))) >> (
        KEY_BITS - passes.run_bits
    )
    is_collision = buckets[: len(axes)] == buckets[len(axes) :]
    first_pass = passes.first_common_run(sketches, np.arange(40_000).reshape(2, -1))
    assert (
        first_pass
        == np.where(is_collision.any(axis=1), is_collision.argmax(axis=1), -1)
    ).all()
    assert (first_pass < 0).mean() < 0.013 and n_rows / 2**passes.run_bits <= 128


def test_unrelaxed_search_returns_exact_top_k_by_inner_product():
    vectors = make_clusters(9, [(500, 0.0), *[(100, 0.2)] * 10])
    vectors[::7] *= 2
    rows = [(i, vector, None) for i, vector in enumerate(vectors.tolist())]
    rows += [rows[0], (None, [9.0] * 16, 1)]
    rows += [(2_000 + 10 * i, vector, 1) for i, vector in enumerate(INVALID_VECTORS)]
    df = embeddings([*rows, (3_000, [1.0, 2.0], 1), (3_001, [-3.0, 0.5], 1)])
    index = build_index(df, shard_rows=600)
    result = search(
        index, df.filter("vec_id % 10 = 0"), k=5, relaxation=1, block_rows=60
    )
    expected = [
        row
        for i in range(0, len(vectors), 10)
        for row in find_exact_neighbours(vectors, i, 5)
    ]
    assert collect_sorted_tuples(result) == [*expected, (3_000, 1, 3_001, -2.0)]


def test_high_dimensional_vectors_use_smaller_shards(spark):
    embedding_expr = (
        f"array_repeat(float(id + 1), {MAX_COMPONENTS // 128}) AS embedding"
    )
    index = build_index(spark.range(130).selectExpr("id AS vec_id", embedding_expr))
    assert index.n_shards == 2 and index.rows.count() == 130


def test_returns_results_for_every_query_in_large_block(spark):
    index = build_index(embeddings([(-1, [1.0, 0.0], None), (-2, [0.0, 1.0], None)]))
    queries_df = spark.range(9_000).selectExpr(
        "id AS vec_id", "array(float(id), 4500.5F) AS embedding"
    )
    expected = [(i, 1, -1 if i > 4_500 else -2, max(i, 4_500.5)) for i in range(9_000)]
    assert collect_sorted_tuples(search(index, queries_df, k=1)) == expected


def test_higher_relaxation_prunes_more_candidates():
    vectors = make_clusters(10, [(200, 0.15)] * 40)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order, radii = build_tree_layout(vectors)
    tree = VantagePointTree(order, vectors[order], radii)
    ids = np.arange(200)
    exact, relaxed = (
        TreeSearch(ids, vectors[ids], 10, factor).visit(tree) for factor in (1, 2)
    )
    assert relaxed.n_compared < 0.7 * exact.n_compared < 0.6 * 200 * len(vectors)
    assert (relaxed.found == exact.found).mean() > 0.95


def test_large_norm_outlier_does_not_degrade_recall():
    vectors = make_clusters(11, [(3_000, 9.0)])
    vectors[1] *= 1_024
    df = embeddings((i, vector, None) for i, vector in enumerate(vectors.tolist()))
    result = search(build_index(df), df.filter("vec_id % 50 = 0"), k=20, relaxation=2)
    expected = {
        row[::2]
        for i in range(0, 3_000, 50)
        for row in find_exact_neighbours(vectors, i, 20)
    }
    assert len(
        expected.intersection(collect_sorted_tuples(result, "query_id", "vec_id"))
    ) >= 0.97 * len(expected)


def test_tuning_lowers_relaxation_for_nearly_equidistant_candidates():
    index_vectors, query_vectors = (
        make_clusters(seed, [(n, 0.05)]).tolist() for seed, n in ((12, 2_000), (13, 20))
    )
    index = build_index(
        embeddings((i, vector, None) for i, vector in enumerate(index_vectors))
    )
    queries_df = embeddings(
        (-1 - i, vector, None) for i, vector in enumerate(query_vectors)
    )
    assert tune_relaxation(index, queries_df, k=20, factors=(2.0, 1.001)) == 1.001


def test_empty_input_returns_no_rows():
    empty_df = embeddings([])
    single_row_df = embeddings([(0, [1.0], 1)])
    assert find_near_duplicate_vectors(empty_df).collect() == []
    assert search(build_index(empty_df), single_row_df, k=3).collect() == []
    assert search(build_index(single_row_df), empty_df, k=3).collect() == []


def test_recall_on_sample_data(spark):
    rows = sorted(
        load_sample_rows("sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    expected = {
        row[::2]
        for i in range(0, len(rows), 20)
        for row in find_exact_neighbours(vectors, i, 20)
    }
    actual = collect_sorted_tuples(
        queries.nearest_neighbours(spark, get_data_dir("sf0.1")), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.99 * len(expected)
