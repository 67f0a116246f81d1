"""Douglas-Peucker simplification of daily trajectories."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from cabtrail.functions.geo import METRES_PER_DEGREE_LON, METRES_PER_DEGREE_LAT
from cabtrail.functions.text import trajectory_id
from cabtrail.operators.ordered import with_position
from cabtrail.scratch import release, restage, stage

# Serialise this module with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SPAN_POINTS = 500_000
_CHUNK_POINTS = 30_000
_SPAN_KEY = ["traj_id", "first_pos"]


def simplify_daily(
    track: DataFrame, tolerance_m: float = 50, max_span_points: int = MAX_SPAN_POINTS
) -> DataFrame:
    """Simplify each daily trajectory, staying within ``tolerance_m`` of every original point.

    ``pos`` is a point's position in the full trajectory. Each task simplifies spans of at most
    ``max_span_points``. For longer trajectories, the initial splits run as Spark jobs.
    """

    @arrow_udf("array<int>")
    def get_retained_indices(lons: pa.Array, lats: pa.Array) -> pa.Array:
        sizes = lons.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        x = METRES_PER_DEGREE_LON * lons.flatten().to_numpy()
        y = METRES_PER_DEGREE_LAT * lats.flatten().to_numpy()
        flat_indices = np.flatnonzero(douglas_peucker(x, y, sizes, tolerance_m))
        offsets = np.append(np.searchsorted(flat_indices, starts), len(flat_indices))
        local_indices = flat_indices - np.repeat(starts, np.diff(offsets))
        return pa.ListArray.from_arrays(
            offsets.astype("int32"), local_indices.astype("int32")
        )

    points = track.select(trajectory_id().alias("traj_id"), "utc", "lon", "lat")
    return (
        _split_into_spans(points, tolerance_m, max_span_points)
        .groupBy(*_SPAN_KEY)
        .agg(
            sort_array(collect_list(struct("utc", "pos", "lon", "lat"))).alias("points")
        )
        .withColumn("places", get_retained_indices("points.lon", "points.lat"))
        .selectExpr(
            *_SPAN_KEY, "inline(transform(places, i -> (i AS place, points[i] AS p)))"
        )
        .filter("place > 0 OR first_pos = 1")
        .selectExpr(
            "traj_id",
            "p.utc",
            "int(coalesce(p.pos, place + 1)) AS pos",
            "p.lon",
            "p.lat",
        )
    )


def _split_into_spans(
    points: DataFrame, tolerance_m: float, max_points: int
) -> DataFrame:
    """Split oversized trajectories into spans at retained points. ``pos`` is null if unsplit."""

    def find_oversized_spans(spans: DataFrame) -> DataFrame:
        return stage(
            spans.groupBy(*_SPAN_KEY).count().filter(col("count") > max_points)
        )

    points = stage(points.withColumn("first_pos", lit(1)))
    oversized = find_oversized_spans(points)
    short_spans = points.join(oversized, _SPAN_KEY, "left_anti").withColumn(
        "pos", lit(None).cast("bigint")
    )
    if oversized.isEmpty():
        return short_spans
    long_spans = stage(points.join(oversized, _SPAN_KEY, "left_semi"))
    long_spans = restage(with_position(long_spans, _SPAN_KEY, ["utc"]), long_spans)
    to_release = [long_spans]
    while not oversized.isEmpty():
        subspans = _split_at_farthest(long_spans, tolerance_m)
        release(*to_release)
        oversized = find_oversized_spans(subspans)
        short_spans = short_spans.unionByName(
            stage(subspans.join(oversized, _SPAN_KEY, "left_anti"))
        )
        long_spans = subspans.join(oversized, _SPAN_KEY, "left_semi")
        to_release = [subspans, oversized]
    release(*to_release)
    return short_spans


def _split_at_farthest(spans: DataFrame, tolerance_m: float) -> DataFrame:
    """Run one Douglas-Peucker step, splitting each span into two that share its farthest point.

    A span that is already within tolerance is reduced to its endpoints.
    """
    x = f"({METRES_PER_DEGREE_LON} * lon)"
    y = f"({METRES_PER_DEGREE_LAT} * lat)"
    endpoints = spans.groupBy(*_SPAN_KEY).agg(
        F.max("pos").alias("last_pos"),
        expr(f"min_by({x}, pos) AS x_a"),
        expr(f"min_by({y}, pos) AS y_a"),
        expr(f"max_by({x}, pos) - min_by({x}, pos) AS dx"),
        expr(f"max_by({y}, pos) - min_by({y}, pos) AS dy"),
    )
    chords = stage(endpoints)
    projection_expr = (
        f"try_divide(({x} - x_a) * dx + ({y} - y_a) * dy, dx * dx + dy * dy)"
    )
    with_distances = spans.join(chords, _SPAN_KEY).selectExpr(
        "*",
        f"least(greatest({projection_expr}, 0), 1) AS along",
        f"hypot({x} - (x_a + along * dx), {y} - (y_a + along * dy)) AS away",
    )
    split_expr = (
        f"IF(max(away) > {tolerance_m}, max_by(pos, struct(away, -pos)), NULL) AS split"
    )
    span_starts_expr = """CASE WHEN pos = split THEN array(first_pos, split)
        WHEN pos > split THEN array(split) ELSE array(first_pos) END"""
    splits = stage(with_distances.groupBy(*_SPAN_KEY).agg(expr(split_expr)))
    subspans = (
        with_distances.join(splits, _SPAN_KEY)
        .filter("split IS NOT NULL OR pos IN (first_pos, last_pos)")
        .withColumn("first_pos", explode(expr(span_starts_expr)))
        .select(spans.columns)
    )
    return restage(subspans, chords, splits)


def douglas_peucker(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, tolerance: float):
    """Return a boolean mask of the points to retain from concatenated polylines.

    Whole polylines are processed in chunks. The working arrays, about ten times the size of their
    input, therefore scale with the chunk size and the longest polyline, not the polyline count.
    """
    starts = np.cumsum(sizes) - sizes
    bounds = np.flatnonzero(np.diff(starts // _CHUNK_POINTS)) + 1
    chunks = zip(
        np.split(x, starts[bounds]),
        np.split(y, starts[bounds]),
        np.split(sizes, bounds),
    )
    return np.concatenate([_simplify_chunk(*chunk, tolerance) for chunk in chunks])


def _simplify_chunk(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, tolerance: float):
    """Run vectorised Douglas-Peucker on one chunk, splitting all pending spans per iteration."""
    ends = np.cumsum(sizes) - 1
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[ends] = keep_mask[ends - sizes + 1] = True
    indices = np.flatnonzero(~keep_mask)
    left = np.repeat(ends - sizes + 1, sizes)[indices]
    right = np.repeat(ends, sizes)[indices]
    while len(indices):
        dist = _distance_to_segment(
            x[indices], y[indices], x[left], y[left], x[right], y[right]
        )
        is_span_start = np.diff(left, prepend=-1) != 0
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        max_dist = np.maximum.reduceat(dist, span_starts)[span_ids]
        split = np.minimum.reduceat(
            np.where(dist == max_dist, indices, len(x)), span_starts
        )[span_ids]
        keep_mask[split[max_dist > tolerance]] = True
        left = np.where(indices > split, split, left)
        right = np.where(indices < split, split, right)
        is_pending = (max_dist > tolerance) & (indices != split)
        indices = indices[is_pending]
        left = left[is_pending]
        right = right[is_pending]
    return keep_mask


def _distance_to_segment(x, y, x_a, y_a, x_b, y_b) -> np.ndarray:
    dx, dy = x_b - x_a, y_b - y_a
    length_squared = dx * dx + dy * dy
    projection = ((x - x_a) * dx + (y - y_a) * dy) / np.where(
        length_squared > 0, length_squared, 1
    )
    projection = np.clip(projection, 0, 1)
    return np.hypot(x - (x_a + projection * dx), y - (y_a + projection * dy))
