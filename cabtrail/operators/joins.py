"""Proximity joins and skew-aware equi-joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, pmod, xxhash64

from cabtrail.functions.tiles import explode_range, explode_tiles, tile_index
from cabtrail.scratch import stage

BLOCK_ROWS = 1_000
MAX_BROADCAST_ROWS = 500_000
_MAX_NARROWINGS = 5


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint that a narrow, staged DataFrame should be the build side of a hash join.

    It is broadcast if it has at most ``max_rows`` rows. Otherwise a shuffle hash join is used,
    which shuffles both sides but avoids sorting the wide probe side.
    """
    return df.hint("broadcast" if df.count() <= max_rows else "shuffle_hash")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` occur in ``right``.

    The distinct keys are staged, so a small key set is broadcast without shuffling ``left``. With
    a large key set, AQE can split skewed partitions, which it cannot do if an aggregation feeds
    the join.
    """
    return left.join(stage(right.select(*keys).distinct()), list(keys), "left_semi")


def blocked_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Perform an inner equi-join, salting hot keys to spread their matches across tasks.

    AQE detects skew by input bytes, so it misses keys with small input but large join output. For
    each hot key, right rows are salted into blocks of about ``block_rows`` and left rows are
    replicated to every block. ``right`` is read twice.
    """
    keys = list(keys)
    block_counts = right.groupBy(*keys).agg(
        ceil(count("*") / block_rows).alias("_blocks")
    )
    hot_keys = block_counts.filter("_blocks > 1")
    if hot_keys.isEmpty():
        return left.join(right, keys)
    hot_keys = stage(hot_keys)
    n_blocks = "coalesce(_blocks, 1)"
    salt = pmod(xxhash64(*right.columns), expr(n_blocks)) + 1
    salted_right = right.join(hot_keys, keys, "left").withColumn("_block", salt)
    replicated_left = left.join(hot_keys, keys, "left").withColumn(
        "_block", explode_range("1", n_blocks)
    )
    return (
        replicated_left.drop("_blocks")
        .join(salted_right.drop("_blocks"), [*keys, "_block"])
        .drop("_block")
    )


def join_nearby(
    left: DataFrame,
    right: DataFrame,
    tolerances: dict[str, float],
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on the ``on`` keys and are within the per-column ``tolerances``.

    Non-key columns from the right side are prefixed with ``other_``. Right rows are binned into
    tiles twice as wide as the tolerance, so each left row probes two tiles per column.
    """
    right = right.toDF(
        *[name if name in on else f"other_{name}" for name in right.columns]
    )
    for name, tolerance in tolerances.items():
        probe_tiles = explode_tiles(
            f"{name} - {tolerance!r}D", f"{name} + {tolerance!r}D", 2 * tolerance
        )
        left = left.withColumn(f"_tile_{name}", probe_tiles)
        right = right.withColumn(
            f"_tile_{name}", tile_index(f"other_{name}", 2 * tolerance)
        )
    tile_columns = [f"_tile_{name}" for name in tolerances]
    is_near = " AND ".join(
        f"abs(other_{name} - {name}) <= {tolerances[name]!r}D" for name in tolerances
    )
    return (
        blocked_join(left, right, [*on, *tile_columns])
        .filter(is_near)
        .drop(*tile_columns)
    )


def plan_radius_fractions(
    df: DataFrame, tile_sizes: dict[str, float], target_candidates: int
) -> list[float]:
    """Return search radius fractions, increasing to 1, for an expanding search.

    The first fraction aims to limit a search in the densest tile to about ``target_candidates``
    rows. ``tile_sizes`` gives the extent of a full-radius search in each column.
    """
    tile_columns = [tile_index(name, size) for name, size in tile_sizes.items()]
    max_tile_rows = (
        df.groupBy(*tile_columns).count().agg(F.max("count")).first()[0] or 1
    )
    # Taxis cluster along streets, so a quarter of the radius contains 1/16 to 1/4 of them.
    n_reductions = min(
        max(math.ceil(math.log(max_tile_rows / target_candidates, 8)), 0),
        _MAX_NARROWINGS,
    )
    return [4.0**-exponent for exponent in range(n_reductions, -1, -1)]
