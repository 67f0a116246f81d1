"""Sessionize tracks into runs of consecutive points, such as trips, stays and visits.

Runs are first computed within each time slice. Only a slice's first and last run can cross a slice
boundary, so only those two rows per slice are shuffled to one task and merged by the same rule.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, expr, lag, lead

from cabtrail.functions.geo import distance_m
from cabtrail.operators.tracks import time_slice

_POINT_COLUMNS = ("utc", "lon", "lat")
_IS_BOUNDARY_RUN = "is_first OR is_last"


def find_runs(
    points: DataFrame,
    keys: Sequence[str],
    breaks: str,
    keep: str = "true",
    carry: Sequence[str] = (),
    path: Sequence[str] = (),
    earlier_runs: DataFrame | None = None,
) -> DataFrame:
    """Split each key's points into runs and return those matching the SQL predicate ``keep``.

    ``utc`` must be unique per key. Each run has ``first_<c>`` and ``last_<c>`` for ``utc``, ``lon``,
    ``lat`` and each ``carry`` column. ``carry`` columns also get ``before_<c>`` from the point
    preceding the run. Each run also has ``n_points``, ``distance_m``, and ``is_first`` and
    ``is_last`` flags relative to its key's other runs. If ``path`` is given, the time and those
    columns of every point are collected into an array. ``breaks`` should then split at every long
    time gap, so the array is limited to one continuous period of reporting.

    ``breaks`` is a SQL predicate that is true when a point starts a new run. It can reference that
    point as ``first_<c>``, the previous point as ``prev_<c>``, and the ``gap_ms`` and ``step_m``
    between them. ``earlier_runs`` holds runs from a previous call that these points may extend.
    """
    endpoint_cols = [*_POINT_COLUMNS, *carry]
    single_point_runs = (
        points.withColumn("_part", time_slice())
        .repartition(*keys, "_part")
        .selectExpr(
            *keys,
            "_part",
            *[
                f"{name} AS {prefix}_{name}"
                for prefix in ("first", "last")
                for name in endpoint_cols
            ],
            *[f"NULL AS before_{name}" for name in carry],
            "1L AS n_points",
            "0D AS distance_m",
            "true AS is_first",
            "true AS is_last",
            *([f"array(struct(utc, {', '.join(path)})) AS path"] if path else []),
        )
    )
    slice_runs = _merge_adjacent_runs(
        single_point_runs, keys, carry, breaks, f"{_IS_BOUNDARY_RUN} OR ({keep})"
    )
    if earlier_runs is not None:
        slice_runs = slice_runs.unionByName(earlier_runs)
    # Each complete run gets its own window partition; a key's boundary runs share the null one.
    regrouped = slice_runs.withColumn(
        "_part", expr(f"IF({_IS_BOUNDARY_RUN}, NULL, first_utc)")
    )
    return _merge_adjacent_runs(regrouped, keys, carry, breaks, keep)


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], carry: Sequence[str], breaks: str, keep: str
) -> DataFrame:
    """Merge each run into the previous one per key and ``_part``, unless ``breaks`` is true."""
    endpoint_cols = [*_POINT_COLUMNS, *carry]
    window = Window.partitionBy(*keys, "_part").orderBy("first_utc")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lag_cols = {
        f"prev_{name}": lag(f"last_{name}").over(window) for name in endpoint_cols
    }
    numbered = (
        runs.withColumns(lag_cols)
        .withColumns(
            {
                "gap_ms": expr("first_utc - prev_utc"),
                "step_m": distance_m("prev_", "first_"),
            }
        )
        # Only a slice's first run is adjacent to the previous row, since complete runs are in
        # other window partitions.
        .withColumn("starts", expr(f"prev_utc IS NULL OR NOT is_first OR ({breaks})"))
        .withColumns(
            {f"before_{c}": expr(f"IF(is_first, prev_{c}, before_{c})") for c in carry}
        )
        .withColumns(
            {
                "run": count_if("starts").over(running_window),
                "next_starts": lead("starts").over(window),
            }
        )
        .withColumns(
            {
                "is_first": expr("is_first AND prev_utc IS NULL"),
                "is_last": expr("is_last AND next_starts IS NULL"),
            }
        )
        # Most discarded runs are single points, which can be filtered out before aggregation.
        .filter(f"(starts AND next_starts) IS NOT TRUE OR {keep}")
    )
    agg_exprs = [
        *[f"min_by(first_{name}, first_utc) AS first_{name}" for name in endpoint_cols],
        *[f"max_by(last_{name}, first_utc) AS last_{name}" for name in endpoint_cols],
        *[f"min_by(before_{name}, first_utc) AS before_{name}" for name in carry],
        "sum(n_points) AS n_points",
        "sum(distance_m + IF(starts, 0, step_m)) AS distance_m",
        "bool_or(is_first) AS is_first",
        "bool_or(is_last) AS is_last",
    ]
    if "path" in runs.columns:
        agg_exprs.append("sort_array(flatten(collect_list(path))) AS path")
    merged = numbered.groupBy(*keys, "_part", "run").agg(*map(expr, agg_exprs))
    return merged.drop("_part", "run").filter(keep)
