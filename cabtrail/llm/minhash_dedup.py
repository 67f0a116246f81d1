"""Find near-duplicate documents with an inverted index join on MinHash signatures.

Each document is added to one posting list per (coordinate, value) pair of its signature. Candidate
pairs that collide in enough lists are verified against their full shingle sets. Candidate pairs are
never materialised as rows: documents are split into blocks, and each task joins the documents from
a pair of blocks (a tile) that share a short posting list.

Identical shingle sets are collapsed into one node up front. The first pass compares each node only
with the most central node on its lists, which connects a large cluster of near-duplicates in linear
time. A second pass joins all pairs that remain unconnected on any list, so no edge that could
change a connected component is missed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    min_by,
    struct,
    to_json,
)

from cabtrail.llm.arrays import to_struct_array, parent_indices
from cabtrail.llm.collisions import SimilarityConfig, link_tile
from cabtrail.llm.documents import document_key, doc_id_from_key, temp_column_name
from cabtrail.llm.numbering import with_row_index
from cabtrail.llm.shingles import ShingleSets
from cabtrail.llm.texts import map_batches, map_texts
from cabtrail.operators.graphs import connected_components
from cabtrail.operators.joins import broadcast_if_small
from cabtrail.scratch import release, restage, stage

BLOCK_ROWS = 512
_CHUNK_BYTES = 1 << 20
_CROWDED_PER_TASK = 4_096
# Each 4x increase over this shingle count quarters the rows per block, bounding its size in bytes.
_USUAL_SHINGLES = 1_024


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's id. Null, empty and blank texts have no shingles and match nothing. Rows with a
    null id are matched normally, but ``component_id`` is null only if no member has an id.
    Duplicate rows get the same result, and empty input produces empty output. ``block_rows`` does
    not affect the result.
    """
    doc_id = doc_id_from_key(col("key"))
    component_id = doc_id_from_key(col("first"))
    return _find_components(docs, config, block_rows).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component found by ``find_near_duplicates``.

    Ties are broken by text hash, then by the other columns for rows with the same id and text.
    """
    duplicate_keys = stage(
        _find_components(docs, config, BLOCK_ROWS)
        .groupBy("key")
        .agg(expr("bool_or(key = first) AS kept"), count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    temp_name = temp_column_name()
    key = col("key").alias(temp_name)
    key_matches = document_key() == col(temp_name)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys.select(key)), key_matches, "left_anti"
    )
    tied_keys = duplicate_keys.filter("kept").select(key)
    if tied_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(broadcast_if_small(tied_keys), key_matches, "left_semi")
        .select(document_key().alias("key"), struct("*").alias("row"))
        .groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _find_components(
    docs: DataFrame, config: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its component's smallest key (``first``)."""
    signatures = docs.select(
        document_key().alias("key"), _compute_signatures(config).alias("set")
    )
    signatures = stage(
        signatures.selectExpr("key", "set.*", "monotonically_increasing_id() AS node")
    )
    sets = stage(
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min(struct("key", "node")).alias("first"), count("*").alias("copies"))
        .select("fingerprint", "n_shingles", "first.*", "copies")
    )
    candidates = _find_candidate_nodes(docs, signatures, sets, config.min_collisions)
    edges = _build_edges(candidates, config, block_rows)
    release(candidates)

    sets = sets.join(connected_components(edges), "node", "left")
    sets = stage(
        sets.selectExpr("fingerprint", "key", "coalesce(component, node) AS component")
    )
    min_keys = stage(sets.groupBy("component").agg(F.min("key").alias("first")))
    sets = sets.join(min_keys, "component").select("fingerprint", "first")
    rows = signatures.join(sets, "fingerprint", "left")
    return rows.selectExpr("key", "n_shingles", "coalesce(first, key) AS first")


def _compute_signatures(config: SimilarityConfig) -> Column:
    def minhash_batch(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, config.shingle_words)
        return to_struct_array(
            n_shingles=sets.sizes,
            fingerprint=sets.fingerprints(),
            signature=sets.signatures(config.n_hashes, config.seed),
        )

    schema = "n_shingles BIGINT, fingerprint BINARY, signature ARRAY<BIGINT>"
    return map_texts(minhash_batch, schema, _CHUNK_BYTES)


def _find_candidate_nodes(
    docs: DataFrame, signatures: DataFrame, sets: DataFrame, min_collisions: int
) -> DataFrame:
    """Return the nodes with at least ``min_collisions`` shared ``lists``, with their ``text``.

    Each node's posting lists are sorted by ascending length. A list that contains only the node's
    exact duplicates does not count as shared.
    """
    postings = signatures.selectExpr("node", "explode(signature) AS list")
    lengths = stage(
        postings.groupBy("list").agg(count("*").alias("length")).filter("length > 1")
    )
    candidates = restage(
        postings.join(lengths.hint("shuffle_hash"), "list")
        .groupBy("node")
        .agg(collect_list(struct("length", "list")).alias("lists"))
        .filter(f"size(lists) >= {min_collisions}")
        .join(sets, "node")
        .withColumn(
            "lists", expr("sort_array(filter(lists, each -> each.length > copies))")
        )
        .filter(f"size(lists) >= {min_collisions}")
        .selectExpr(
            "node",
            "key",
            "n_shingles",
            "lists.list AS lists",
            "aggregate(lists.length, 0D, (total, length) -> total + ln(length)) AS centrality",
            f"int(ceil(log(4, greatest(n_shingles / {_USUAL_SHINGLES}, 1)))) AS size_class",
        ),
        lengths,
    )
    candidate_keys = broadcast_if_small(candidates.select("key", "node"))
    texts = docs.select(document_key().alias("key"), "text").join(candidate_keys, "key")
    candidates_with_text = (
        texts.select("node", "text").distinct().join(candidates.drop("key"), "node")
    )
    return restage(candidates_with_text, candidates)


def _build_edges(
    candidates: DataFrame, config: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Build edges connecting all candidates that match directly or transitively."""

    def join_tiles(assignments: DataFrame) -> DataFrame:
        return stage(
            assignments.join(candidates.select("node", "lists", "text"), "node")
            .groupBy("probing", "posted")
            .applyInArrow(
                lambda tile: link_tile(tile, config), "src BIGINT, dst BIGINT"
            )
        )

    def assign_blocks(nodes: DataFrame, *order_by: Column | str) -> DataFrame:
        rows_per_block = f"greatest(shiftright({block_rows}, 2 * size_class), 1)"
        return with_row_index(
            nodes, ["size_class", *order_by, "node"], "place"
        ).selectExpr(
            "*",
            f"shiftleft(place DIV {rows_per_block}, 5) + size_class AS block",
            "place DIV 64 AS word",
            "shiftleft(1L, int(place % 64)) AS bit",
        )

    prefix_sql = (
        f"explode(slice(lists, 1, size(lists) - {config.min_collisions - 1})) AS list"
    )
    postings = candidates.selectExpr("node", "centrality", "size_class", prefix_sql)
    nodes = assign_blocks(_with_anchors(postings), "anchor")
    anchor_edges = join_tiles(
        nodes.selectExpr(
            "block", "stack(2, anchor, true, node, false) AS (node, is_probe)"
        )
        .selectExpr(
            "node", "node AS group", "block AS probing", "block AS posted", "is_probe"
        )
        .distinct()
    )
    roots = anchor_edges.groupBy(col("src").alias("node")).agg(
        F.min("dst").alias("root")
    )
    grouped = candidates.join(roots, "node", "left").withColumn(
        "group", coalesce("root", "node")
    )
    postings = grouped.selectExpr(
        "node", "group", "n_shingles", "size_class", prefix_sql
    )
    postings = _prune_unmatchable_postings(
        _filter_multi_group_postings(postings), candidates, config, block_rows // 4
    )
    # A list's largest group is replicated to every block containing one of the list's other nodes,
    # so pack those nodes into few blocks.
    nodes = postings.groupBy("node", "group", "size_class").agg(
        F.max("largest").alias("crowd")
    )
    nodes = assign_blocks(nodes, "crowd", expr("group = crowd.group"), "group")
    tile_bitmaps = _remaining_visitors(
        postings.select("node", "list", "is_stray").join(nodes, "node")
    )
    assignments = nodes.join(tile_bitmaps, ["block", "word"]).filter("bits & bit != 0")
    return anchor_edges.union(
        join_tiles(assignments.select("node", "group", "probing", "posted", "is_probe"))
    )


def _with_anchors(postings: DataFrame) -> DataFrame:
    """Assign each node an ``anchor``: the most central node on the posting lists in its prefix.

    The anchor is shuffled to the node's block, so the node takes the larger of their size classes.
    """
    most_central = F.max(struct("centrality", "node", "size_class")).alias("best")
    size_class_sql = "greatest(size_class, best.size_class) AS size_class"
    return (
        postings.join(stage(postings.groupBy("list").agg(most_central)), "list")
        .groupBy("node", "size_class")
        .agg(F.max("best").alias("best"))
        .selectExpr("node", "best.node AS anchor", size_class_sql)
    )


def _filter_multi_group_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings of lists that span multiple groups.

    ``is_stray`` flags nodes outside their list's ``largest`` group.
    """
    multi_group_lists = stage(
        postings.groupBy("list", "group")
        .agg(count("*").alias("size"), F.min("n_shingles").alias("least_shingles"))
        .groupBy("list")
        .agg(
            F.max(struct("size", "group")).alias("largest"),
            F.sum("size").alias("length"),
            F.min("least_shingles").alias("least_shingles"),
        )
        .filter("largest.size < length")
    )
    is_outside_largest = expr("group != largest.group")
    return restage(
        postings.join(multi_group_lists, "list").withColumn(
            "is_stray", is_outside_largest
        ),
        multi_group_lists,
    )


def _prune_unmatchable_postings(
    postings: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    length_threshold: int,
) -> DataFrame:
    """Remove nodes from long posting lists if they have too many unique shingles to match.

    This prunes most documents that only share a passage, as well as near misses around a large
    cluster. The similarity upper bound assumes a match that contains all of the node's non-unique
    shingles and is the smallest set on the list.
    """
    is_long = col("length") > length_threshold
    long_list_nodes = stage(postings.filter(is_long).select("node").distinct())
    if not (n_nodes := long_list_nodes.count()):
        return postings

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ShingleSets(batch["text"], config.shingle_words)
            hashes, first_indices, counts = np.unique(
                sets.hashes, return_index=True, return_counts=True
            )
            node = batch["node"].take(parent_indices(sets.sizes)[first_indices])
            yield pa.record_batch(
                {"shingle": hashes.view(np.int64), "n": counts, "node": node}
            )

    # These texts overlap heavily, so larger partitions reduce the number of shingles shuffled.
    texts = candidates.join(long_list_nodes, "node").select("node", "text")
    texts = texts.repartition(math.ceil(n_nodes / _CROWDED_PER_TASK))
    unique_counts = (
        map_batches(
            texts, count_doc_frequencies, "shingle BIGINT, n BIGINT, node BIGINT"
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    n_unique = coalesce("n_own", lit(0))
    max_intersection = col("n_shingles") - n_unique
    min_union = greatest("least_shingles", max_intersection) + n_unique
    may_match = 100 * max_intersection >= config.min_percent * min_union
    return restage(
        postings.join(unique_counts, "node", "left").filter(~is_long | may_match),
        postings,
        long_list_nodes,
    )


def _remaining_visitors(postings: DataFrame) -> DataFrame:
    """Assign nodes to tiles so that every unconnected pair on a posting list shares a tile.

    Each such pair includes a node outside the list's largest group (``is_stray``). These nodes
    probe all blocks of the list; if both nodes are flagged, the one in the earlier block probes.
    Similar nodes have adjacent row indices, so each list is first compressed into a bitmap, with
    the ``bits`` of each ``word`` covering 64 indices.
    """
    bitmaps = postings.groupBy("list", "block", "word", "is_stray").agg(
        bit_or("bit").alias("bits")
    )
    bitmaps = stage(bitmaps)
    blocks = stage(
        bitmaps.selectExpr(
            "list", "block AS other", "is_stray AS has_strays"
        ).distinct()
    )
    probe_side = (
        bitmaps.filter("is_stray")
        .join(blocks, "list")
        .filter("NOT has_strays OR block <= other")
        .selectExpr("*", "block AS probing", "other AS posted", "true AS is_probe")
    )
    build_side = (
        bitmaps.join(blocks.filter("has_strays"), "list")
        .filter("NOT is_stray OR other <= block")
        .selectExpr("*", "other AS probing", "block AS posted", "false AS is_probe")
    )
    assignments = probe_side.union(build_side).groupBy(
        "probing", "posted", "is_probe", "block", "word"
    )
    return assignments.agg(bit_or("bits").alias("bits"))
