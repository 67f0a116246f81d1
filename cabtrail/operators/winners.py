"""Deduplicate to one row per key, using map-side partial aggregation to keep skewed keys cheap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "seq", **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key, plus any extra named aggregates.

    Rows of a key that tie on ``order_col`` must be exact duplicates.
    """
    return _select_per_key(df, keys, order_col, max_by, extra_aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "seq"
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key."""
    return _select_per_key(df, keys, order_col, min_by, {})


def get_current_entries(writes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the current state of a key-value store from its exported write log."""
    return get_latest_per_key(writes, keys, "write_seq")


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Callable,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    # Aggregate each column rather than a struct, so numeric columns can use hash aggregation.
    aggs = {name: agg_func(name, order_col) for name in df.columns if name not in keys}
    return df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in (aggs | extra_aggs).items()]
    )
