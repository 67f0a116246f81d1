"""Find near-duplicate embeddings by multi-pass sorted-neighbourhood search over LSH keys.

Each pass builds a sort key by concatenating random one-bit hashes from a vector's sketch. Vectors
are sorted by key and compared within a sliding window: first by sketch, then by cosine similarity
if the sketches are close. Passes shuffle only sketches; full vectors are joined in for verification.

Verified pairs from all passes form the links of a similarity graph. A pair is counted in the first
pass where it shares a run (a common key prefix). That pass can be derived from the sketches, so
tasks emit link counts and a spanning forest instead of individual pairs.

Two techniques preserve recall and limit cost in dense regions:

- If a run is larger than the window, its vectors' windows extend to the end of the run, and the
  extra comparisons are distributed across tasks in blocks.
- By the triangle inequality, all vectors within half the threshold angle of a centre are linked.
  The centres of large clusters (the ``crowd`` column) are estimated from a sample, and their
  members are counted instead of compared pairwise.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc_nulls_first,
    expr,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    xxhash64,
)

from cabtrail.functions.tiles import explode_range
from cabtrail.llm.arrays import to_list_array, to_struct_array
from cabtrail.llm.numbering import with_monotonic_id, make_ids_consecutive
from cabtrail.llm.sketches import KEY_BITS, SKETCH_BITS, PassPlan, plan_passes
from cabtrail.llm.vectors import (
    to_matrix,
    normalize_rows,
    deduplicate_embeddings,
    rescale_rows,
)
from cabtrail.operators.graphs import connected_components
from cabtrail.scratch import restage, stage

_PASSES_PER_SORT = 24
_WINDOWS_PER_BLOCK = 4
_SAMPLE_ROWS = 2_000
_MIN_SAMPLED_CLUSTER_SIZE = 4
_ROUNDING_TOLERANCE = 1e-9
_LINKS_SCHEMA = "node BIGINT, n_links BIGINT, root BIGINT, may_recur BOOLEAN"
_TILE_KEY = ("pass", "block", "lane", "dims")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    window: int = 256,
    miss_rate: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``vec_id``, with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same ``label`` and dimension, and a double-precision
    cosine similarity of at least ``min_cosine``. The number of passes is chosen from the table size
    so that the false negative rate is at most ``miss_rate`` at the threshold, and far lower above
    it. ``component_id`` is the smallest id in the connected component, and that vector is ``kept``.

    A row has no links and is kept if its id or label is null, or if its ``embedding`` is null, zero
    or contains a null or non-finite value. Duplicate ids, including null, are deduplicated by
    keeping the greatest vector. Empty input produces empty output.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("Both the cosine and the miss rate must lie between 0 and 1")
    deduplicated = stage(deduplicate_embeddings(embeddings, "label"))
    unique_vectors = stage(
        deduplicated.dropna(subset=["vector", "label"])
        .groupBy("label", "dims", "vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    sizes = (
        unique_vectors.groupBy("label", "dims")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    max_group_size, n_nodes = (size or 1 for size in sizes)
    plan = plan_passes(max_group_size, min_cosine, window, miss_rate, seed)
    hashed = _sketch_and_assign_cluster(
        plan, _estimate_cluster_centres(unique_vectors, n_nodes, min_cosine), min_cosine
    )
    nodes = unique_vectors.withColumn("hashed", hashed).select(
        *unique_vectors.columns, "hashed.*"
    )
    nodes = restage(nodes, unique_vectors)

    pass_ids = range(len(plan.orders))
    pass_batches = (
        pass_ids[start:][:_PASSES_PER_SORT] for start in pass_ids[::_PASSES_PER_SORT]
    )
    batch_links = [
        _find_links(nodes, plan, batch, window, min_cosine) for batch in pass_batches
    ]
    links = reduce(lambda a, b: a.union(b), batch_links)
    cluster_key = ["label", "dims", "crowd"]
    clusters = nodes.dropna(subset="crowd").groupBy(*cluster_key)
    clusters = stage(
        clusters.agg(F.sum("copies").alias("crowd_size"), F.min("node").alias("root"))
    )
    nodes = nodes.join(clusters, cluster_key, "left")
    forest = (
        links.select("node", "root")
        .union(nodes.select("node", "root"))
        .toDF("src", "dst")
    )
    nodes = nodes.join(
        links.groupBy("node").agg(F.sum("n_links").alias("found")), "node", "left"
    )
    nodes = nodes.join(connected_components(forest), "node", "left")
    return deduplicated.join(nodes, ["label", "vector"], "left").selectExpr(
        "vec_id",
        "coalesce(crowd_size, copies, 1) - 1 + coalesce(found, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "vec_id <=> coalesce(component, node, vec_id) AS kept",
    )


def _estimate_cluster_centres(
    nodes: DataFrame, n_nodes: int, min_cosine: float
) -> dict[int, np.ndarray]:
    """Estimate cluster centres per dimension from a sample, largest first. Only an optimisation."""
    is_sampled = pmod(xxhash64("node"), lit(math.ceil(n_nodes / _SAMPLE_ROWS))) == 0
    sample = (
        nodes.filter(is_sampled)
        .select("node", "dims", "vector")
        .limit(2 * _SAMPLE_ROWS)
    )
    sample = sample.toArrow().sort_by("node")
    centres = {}
    for dims in pc.unique(sample["dims"]).to_pylist():
        points = normalize_rows(
            to_matrix(sample["vector"].filter(pc.equal(sample["dims"], dims)))
        )
        is_similar = points @ points.T >= min_cosine
        is_unassigned = np.ones(len(points), bool)
        centroids = []
        for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            members = is_similar[row] & is_unassigned
            if members.sum() >= _MIN_SAMPLED_CLUSTER_SIZE:
                centroids.append(points[members].mean(axis=0))
                is_unassigned &= ~members
        if centroids:
            centres[dims] = normalize_rows(np.array(centroids))
    return centres


def _sketch_and_assign_cluster(
    plan: PassPlan, centres: dict[int, np.ndarray], min_cosine: float
) -> Column:
    """Compute each vector's ``sketch`` and ``crowd``, its first matching cluster's index or null."""
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE

    @arrow_udf("sketch BINARY, crowd INT")
    def sketch_vectors(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        sign_bits = np.zeros((len(vectors), SKETCH_BITS), bool)
        cluster_ids = np.full(len(vectors), -1, np.int32)
        for dims in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == dims)
            points = normalize_rows(to_matrix(vectors.take(rows)))
            sign_bits[rows] = plan.sides(points)
            if dims in centres:
                in_cluster = points @ centres[dims].T >= half_angle_cosine
                cluster_ids[rows] = np.where(
                    in_cluster.any(axis=1), in_cluster.argmax(axis=1), -1
                )
        sketches = pa.array([row.tobytes() for row in np.packbits(sign_bits, axis=1)])
        return to_struct_array(
            sketch=sketches, crowd=pa.array(cluster_ids, mask=cluster_ids < 0)
        )

    return sketch_vectors("vector")


def _find_links(
    nodes: DataFrame, plan: PassPlan, pass_ids: range, window: int, min_cosine: float
) -> DataFrame:
    """Return rows of a ``node``, a partial ``n_links`` count, and a ``root`` it is connected to.

    All passes in ``pass_ids`` share one sort. The largest cluster sorts last within each run, so
    its members, which need no pairwise comparison, keep the regular window size.
    """

    @arrow_udf("array<bigint>")
    def compute_sort_keys(sketches: pa.Array) -> pa.Array:
        keys = plan.keys(_sketches_to_matrix(sketches), pass_ids)
        return to_list_array(keys.ravel(), np.full(len(sketches), len(pass_ids)))

    run_key = ["pass", "dims", "label", "run"]
    entries = (
        nodes.select("dims", "label", "crowd", "node", "sketch")
        .select("*", posexplode_outer(compute_sort_keys("sketch")).alias("pass", "key"))
        .withColumn("pass", col("pass") + pass_ids.start)
        .withColumn("run", shiftright("key", KEY_BITS - plan.run_bits))
    )
    ordered = with_monotonic_id(
        entries, [*run_key, desc_nulls_first("crowd"), "key", "node"], "place"
    )
    entries = make_ids_consecutive(ordered, "place")
    run_aggs = ["count(*) AS size", "max(place) AS run_end", "min(crowd) AS last_crowd"]
    long_runs = stage(
        entries.groupBy(*run_key).agg(*map(expr, run_aggs)).filter(f"size > {window}")
    )
    window_end = (
        f"greatest(place + {window}, IF(crowd = last_crowd, NULL, run_end)) AS end"
    )
    entries = entries.join(long_runs, run_key, "left").selectExpr(
        "pass", "dims", "label", "crowd", "node", "sketch", "place", window_end
    )

    def filter_candidate_rows(tile: pa.Table) -> pa.Table:
        pairs, _ = _find_candidate_pairs(tile, plan)
        return tile.filter(np.bincount(pairs.ravel(), minlength=len(tile)) > 0)

    tiled_entries = _assign_tiles(entries, _WINDOWS_PER_BLOCK * window)
    links = restage(
        tiled_entries.groupBy(*_TILE_KEY)
        .applyInArrow(filter_candidate_rows, tiled_entries.schema.toNullable())
        .join(nodes.select("node", "vector", "copies"), "node")
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_candidates(tile, plan, min_cosine), _LINKS_SCHEMA
        ),
        ordered,
        long_runs,
    )
    return links.filter("NOT may_recur").union(links.filter("may_recur").distinct())


def _assign_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Group each block of sorted rows with the entries whose windows overlap it.

    Lane 0 holds the block and its predecessor. Each earlier block gets its own lane with a replica
    of the target block, so a task never holds more than two blocks at a time.
    """
    source_block = f"place DIV {block_rows}"
    exploded = entries.withColumn(
        "block", explode_range(source_block, f"end DIV {block_rows}")
    )
    exploded = exploded.withColumn(
        "lane", expr(f"greatest(block - {source_block} - 1, 0)")
    )
    extra_lanes = stage(
        exploded.filter("lane > 0").select("pass", "block", "lane").distinct()
    )
    replicas = entries.withColumn("block", expr(source_block)).join(
        extra_lanes, ["pass", "block"]
    )
    return exploded.unionByName(replicas).withColumn(
        "is_host", expr(f"block = {source_block}")
    )


def _find_candidate_pairs(
    tile: pa.Table, plan: PassPlan
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs to verify in this tile, and a mask of those that never share a run."""
    is_target, positions, ends = (
        tile[name].to_numpy() for name in ("is_host", "place", "end")
    )
    is_probe = ~is_target | (tile["lane"][0].as_py() == 0)
    labels = pc.rank(tile["label"], tiebreaker="dense").to_numpy()
    cluster_ids = tile["crowd"].fill_null(-1).to_numpy()
    sketches = _sketches_to_matrix(tile["sketch"])

    a, b = pairs = plan.close_pairs(
        sketches, np.flatnonzero(is_probe), np.flatnonzero(is_target)
    )
    is_in_window = (
        (positions[a] < positions[b])
        & (positions[b] <= ends[a])
        & (labels[a] == labels[b])
    )
    pairs = pairs[
        :, is_in_window & ((cluster_ids[a] != cluster_ids[b]) | (cluster_ids[a] < 0))
    ]
    first_pass = plan.first_common_run(sketches, pairs)
    should_verify = (first_pass == tile["pass"][0].as_py()) | (first_pass < 0)
    return pairs[:, should_verify], first_pass[should_verify] < 0


def _verify_candidates(tile: pa.Table, plan: PassPlan, min_cosine: float) -> pa.Table:
    """Verify candidates by cosine similarity and return each linked node's link count and root.

    Rare links that share no run may recur in other passes, so they get separate rows to deduplicate.
    """
    pairs, may_recur = _find_candidate_pairs(tile, plan)
    vectors = rescale_rows(to_matrix(tile["vector"]))
    norms, (a, b) = np.linalg.norm(vectors, axis=1), pairs
    is_link = (vectors @ vectors.T)[a, b] / (norms[a] * norms[b]) >= min_cosine
    unique_pairs = pairs[:, is_link & ~may_recur]
    recurring_pairs = pairs[:, is_link & may_recur]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(
        unique_pairs.ravel(), copies[unique_pairs[::-1]].ravel(), len(tile)
    )
    linked_rows = np.flatnonzero(n_links)
    return pa.table(
        {
            "node": nodes[np.append(linked_rows, recurring_pairs)],
            "n_links": np.append(
                n_links[linked_rows], copies[recurring_pairs[::-1]]
            ).astype(np.int64),
            "root": nodes[
                np.append(
                    _find_component_roots(unique_pairs, len(tile))[linked_rows],
                    recurring_pairs[::-1],
                )
            ],
            "may_recur": np.arange(len(linked_rows) + recurring_pairs.size)
            >= len(linked_rows),
        }
    )


def _sketches_to_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    buffer = b"".join(sketches.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint8).reshape(len(sketches), -1)


def _find_component_roots(pairs: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(n_rows)
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return roots
