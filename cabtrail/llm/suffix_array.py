"""Build a suffix array over many symbol sequences by prefix doubling (Manber and Myers, 1993).

A suffix's rank on its first 2w symbols is derived from two ranks on w symbols: its own, and that of
the suffix w positions later. Each step sorts only the distinct rank pairs, so even a prefix shared
by a third of all suffixes is a single row in the sort. Row width is independent of prefix length.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead

from cabtrail.llm.numbering import (
    with_monotonic_id,
    with_row_index,
    make_ids_consecutive,
)
from cabtrail.scratch import restage

_END_SENTINEL = -1


class SuffixArray(NamedTuple):
    """``suffixes`` with a zero-based ``rank``, and the longest common prefix (LCP) of adjacent ranks.

    ``lcps`` has a row for every ``rank`` but the first; ``lcp`` is measured against the previous rank.
    """

    suffixes: DataFrame
    lcps: DataFrame


def build_suffix_array(symbols: DataFrame, depth: int) -> SuffixArray:
    """Sort the suffixes starting at each row by at least their first ``depth`` symbols.

    Each row must have a ``sequence``, an ``offset`` within it and a non-negative ``symbol``; other
    columns are preserved. Suffixes that match on the sorted prefix share a rank. Set ``depth`` to
    the length of the longest sequence for a full sort.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    widths = [2**power for power in range(max((depth - 1).bit_length(), 1))]
    suffixes = pairs = symbols.withColumnRenamed("symbol", "rank")
    staged, rank_tables = [], {}
    for width in widths:
        tail_rank = lead("rank", width, _END_SENTINEL).over(sequence_window)
        pairs = restage(
            suffixes.withColumn("tail", tail_rank).withColumnRenamed("rank", "head"),
            pairs,
        )
        staged.append(
            with_monotonic_id(
                pairs.select("head", "tail").distinct(), ["head", "tail"], "rank"
            )
        )
        rank_tables[width] = (
            make_ids_consecutive(staged[-1], "rank")
            if width == widths[-1]
            else staged[-1]
        )
        suffixes = pairs.join(rank_tables[width], ["head", "tail"]).drop("head", "tail")
    return SuffixArray(
        suffixes, restage(_compute_adjacent_lcps(rank_tables), *staged[:-1])
    )


def with_lcp_intervals(prefixes: DataFrame, lcps: DataFrame) -> DataFrame:
    """Add an ``interval`` key shared by rows that start with the same ``depth`` symbols.

    Each row identifies a suffix by ``rank`` and gives a ``depth`` within the array's sort depth.
    All suffixes with that prefix must be present. They form a rank range with LCPs >= ``depth``.
    """
    ranks = prefixes.select("depth", "rank").distinct()
    matching_ranks = ranks.join(lcps, "rank").filter("lcp >= depth")
    # Gaps and islands: rank minus row index is constant across consecutive ranks.
    ranges = with_row_index(matching_ranks, ["depth", "rank"], "place").selectExpr(
        "depth", "rank - place AS range", "explode(array(rank - 1, rank)) AS member"
    )
    ranges = ranges.withColumnRenamed("member", "rank").distinct()
    interval = expr(
        "struct(depth, range IS NULL AS is_one_rank, coalesce(range, rank) AS id)"
    )
    joined = prefixes.join(ranges, ["depth", "rank"], "left")
    return joined.withColumn("interval", interval).drop("range")


def _compute_adjacent_lcps(rank_tables: dict[int, DataFrame]) -> DataFrame:
    """Compute LCPs from the widest level down, following the tails if the heads match, else the heads."""

    def next_rank_expr(side: str) -> str:
        half_rank = f"IF(a_head = b_head, {side}_tail, {side}_head)"
        # Give exhausted suffixes a unique negative join key per row to avoid skew.
        return f"coalesce(nullif({half_rank}, {_END_SENTINEL}), -rank) AS {side}"

    adjacent = rank_tables[max(rank_tables)].filter("rank > 0")
    pairs = adjacent.selectExpr("rank", "rank - 1 AS a", "rank AS b", "0 AS lcp")
    for width in sorted(rank_tables, reverse=True):
        for side in "ab":
            columns = [
                f"rank AS {side}",
                f"head AS {side}_head",
                f"tail AS {side}_tail",
            ]
            pairs = pairs.join(rank_tables[width].selectExpr(*columns), side, "left")
        lcp_expr = f"lcp + IF(a_head = b_head, {width}, 0) AS lcp"
        pairs = pairs.selectExpr(
            "rank", next_rank_expr("a"), next_rank_expr("b"), lcp_expr
        )
    return pairs.select("rank", "lcp")
