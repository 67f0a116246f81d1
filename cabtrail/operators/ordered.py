"""Skew-tolerant running aggregates over ordered groups.

A window sorts each group in a single task, and one taxi id can account for a third of all pings.
``with_running_aggregates`` splits a skewed group into consecutive chunks, evaluates the window on
each chunk independently, and propagates one summary row per chunk to the following chunks. The
result is the same as with a plain window.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

MIN_CHUNK_ROWS_KEY = "spark.cabtrail.minPieceRows"
_MIN_CHUNK_ROWS = 50_000
_CHUNKS_PER_PARTITION = 4
_MAX_CHUNKS = 50_000
_SAMPLES_PER_CHUNK = 20


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a group's rows up to ``last_row``; null for an empty frame.

    ``fold`` is the aggregate function, ``summarise`` reduces a chunk to a single input for it, and
    ``combine`` merges a row's result within its chunk with the result over the other chunks.
    """

    value: Column | str
    fold: Callable[[Column | str], Column]
    summarise: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = -1

    def over(
        self, value: Column | str, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the aggregate of ``value`` as a plain window expression."""
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return self.fold(value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )


def previous(value: Column | str) -> RunningAggregate:
    """Take the previous row's value. It must not be null; wrap nullable values in a struct."""
    return RunningAggregate(value, last, max_by, coalesce)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum of ``value`` over all preceding rows."""
    return RunningAggregate(value, F.max, lambda value, _: F.max(value), greatest)


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over all preceding rows."""
    return RunningAggregate(
        value, F.sum, lambda value, _: F.sum(value), lambda a, b: coalesce(a + b, a, b)
    )


def group_total(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the entire group."""
    return RunningAggregate(
        value,
        F.sum,
        lambda value, _: F.sum(value),
        lambda chunk_sum, group_sum: coalesce(group_sum, chunk_sum),
        Window.unboundedFollowing,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column per named aggregate, partitioned by ``keys`` and sorted by ``order_by``.

    Keys must not be null. A row count and a small sample identify skewed groups and their chunk
    boundaries, which affect only how the work is distributed. ``df`` is evaluated more than once,
    so stage it if it is expensive to compute.
    """

    def build_window_columns(*partition_cols: str) -> dict[str, Column]:
        return {
            name: agg.over(agg.value, partition_cols, order_by)
            for name, agg in aggs.items()
        }

    split = _split_skewed_groups(df, keys, order_by)
    if split is None:
        return df.withColumns(build_window_columns(*keys))

    is_skewed, chunk_id = split
    chunk_keys = [*keys, "_piece"]
    df = df.withColumn("_piece", when(is_skewed, chunk_id).otherwise(0))
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    cross_chunk_aggs = (
        df.filter(is_skewed)
        .groupBy(*chunk_keys)
        .agg(
            *[
                agg.summarise(agg.value, sort_key).alias(name)
                for name, agg in aggs.items()
            ]
        )
        .withColumns(
            {f"_{name}": agg.over(name, keys, ["_piece"]) for name, agg in aggs.items()}
        )
        .drop(*aggs)
    )
    return (
        df.withColumns(build_window_columns(*chunk_keys))
        .join(cross_chunk_aggs, chunk_keys, "left")
        .withColumns(
            {
                name: agg.combine(col(name), col(f"_{name}"))
                for name, agg in aggs.items()
            }
        )
        .drop("_piece", *[f"_{name}" for name in aggs])
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``pos``, the 1-based row number within each group."""
    counted = with_running_aggregates(df, keys, order_by, pos=sum_before(lit(1)))
    return counted.withColumn("pos", expr("coalesce(pos, 0) + 1"))


def _split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[Column, Column] | None:
    """Return ``(is_skewed, chunk_id)`` column expressions, or None if no group is skewed."""
    conf = df.sparkSession.conf
    n_rows = df.count()
    n_chunks = min(
        n_rows // int(conf.get(MIN_CHUNK_ROWS_KEY, str(_MIN_CHUNK_ROWS))),
        _CHUNKS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        _MAX_CHUNKS,
    )
    if n_chunks <= 2:
        return None

    group_hash = xxhash64(lit(0), *keys)
    sort_key = struct(group_hash.alias("_group"), *order_by)
    sort_keys_df = df.select(sort_key.alias("place"))
    # The sample is capped at about a million rows, regardless of table size.
    split_points = (
        sort_keys_df.sample(min(1.0, n_chunks * _SAMPLES_PER_CHUNK / n_rows), seed=0)
        .withColumn("rank", row_number().over(Window.orderBy("place")))
        .filter(col("rank") % _SAMPLES_PER_CHUNK == 0)
        .select("rank", "place._group", to_json("place"))
        .collect()
    )
    splits_per_group = Counter(key_hash for _, key_hash, _ in split_points)
    skewed_hashes = {
        key_hash for key_hash, n_splits in splits_per_group.items() if n_splits > 1
    }
    if not skewed_hashes:
        return None

    bounds = [
        key_json
        for _, key_hash, key_json in sorted(split_points)
        if key_hash in skewed_hashes
    ]
    sort_key_type = sort_keys_df.schema["place"].dataType.simpleString()
    sorted_bounds = from_json(lit(f"[{','.join(bounds)}]"), f"array<{sort_key_type}>")
    return group_hash.isin(sorted(skewed_hashes)), _bisect(
        sorted_bounds, len(bounds), sort_key
    )


def _bisect(sorted_values: Column, size: int, value: Column) -> Column:
    """Count the sorted values less than or equal to ``value`` using binary search."""
    steps = lit([2**power for power in reversed(range(size.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(sorted_values, index + step - 1) <= value
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)
