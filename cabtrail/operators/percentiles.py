"""Exact percentiles that, unlike Spark's built-ins, never buffer a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from cabtrail.operators.ordered import group_total, with_running_aggregates, sum_before
from cabtrail.scratch import stage


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *agg_exprs: str
) -> DataFrame:
    """Return a staged count ``n`` of each value per key, plus the SQL aggregates ``agg_exprs``."""
    return stage(
        df.groupBy(*keys, value_col).agg(count("*").alias("n"), *map(expr, agg_exprs))
    )


def compute_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *agg_exprs: str,
    **percentiles: int,
) -> DataFrame:
    """Compute the named percentiles and the SQL aggregates ``agg_exprs`` per key of a histogram.

    Uses the nearest-rank method: the p-th percentile is the smallest value with at least p% of the
    values at or below it. For an even count, the median is the lower of the two middle values.
    """
    ranked = with_running_aggregates(
        counts, keys, [value_col], n_below=sum_before("n"), n_all=group_total("n")
    )
    percentile_exprs = [
        f"min({value_col}) FILTER (WHERE 100 * (coalesce(n_below, 0) + n) >= {percent} * n_all) {name}"
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(*map(expr, [*agg_exprs, *percentile_exprs]))
