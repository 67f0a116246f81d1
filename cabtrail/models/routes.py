"""Cluster trips by route, keeping each within a given radius of a real, representative trip.

The algorithm avoids an all-pairs comparison. Each iteration buckets the unassigned trips into
coarse tiles by shape and selects candidates per tile. A candidate with no higher-support candidate
within the radius becomes a representative, and nearby trips are assigned to it.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    expr,
    hypot,
    inline,
    lag,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from cabtrail.functions.geo import (
    METRES_PER_DEGREE_LON,
    METRES_PER_DEGREE_LAT,
    distance_m,
    project_to_xy,
)
from cabtrail.functions.tiles import explode_range, tile_index
from cabtrail.operators import tracks
from cabtrail.operators.joins import join_nearby
from cabtrail.operators.trips import TRIP_KEY, passenger_trips
from cabtrail.scratch import release, restage, stage

WAYPOINTS = 8
# Indices into a shape that are averaged to get the centroid x and y of its first and second half.
_CENTRES = {
    f"{half}_{axis}": range(start + offset, start + WAYPOINTS, 2)
    for half, start in (("early", 0), ("late", WAYPOINTS))
    for offset, axis in enumerate("xy")
}


def cluster_routes(track: DataFrame, radius_m: float = 500) -> DataFrame:
    """Return each trip with its cluster and the cluster's representative ``route`` as WKT.

    ``deviation_m`` is the root mean square distance between a trip's waypoints and those of the
    representative, and never exceeds ``radius_m``. Clusters are added as needed to meet this bound.
    Position spikes are removed from the paths. A trip that still has an implausible speed (e.g.
    from a shared id), or only one remaining point, gets a false ``is_drivable`` and no cluster.
    """
    trips = passenger_trips(tracks.flag_spikes(track), path=["lon", "lat", "is_spike"])
    trips = stage(trips.select(*TRIP_KEY, "path"))
    members = _assign_clusters(compute_trip_shapes(trips), radius_m)
    vertices = ", ".join(
        f"format_string('%.6f %.6f', shape[{i}] / {METRES_PER_DEGREE_LON}, shape[{i + 1}] / {METRES_PER_DEGREE_LAT})"
        for i in range(0, 2 * WAYPOINTS, 2)
    )
    route_sql = f"'LINESTRING (' || concat_ws(', ', {vertices}) || ')'"
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_trips"),
        expr(f"max(IF(is_representative, {route_sql}, NULL)) AS route"),
    )
    clustered = members.join(stage(clusters), "cluster_id")
    return trips.join(clustered, TRIP_KEY, "left").selectExpr(
        *TRIP_KEY,
        "cluster_id IS NOT NULL AS is_drivable",
        "cluster_id",
        "cluster_trips",
        "is_representative IS TRUE AS is_representative",
        "deviation_m",
        "route",
    )


def compute_trip_shapes(trips: DataFrame) -> DataFrame:
    """Resample each drivable trip's ``path`` into a ``shape``: x and y of equidistant waypoints.

    Resampling by distance makes the shape independent of speed and of the reporting interval.
    """
    trip_window = Window.partitionBy(*TRIP_KEY)
    ordered_window = trip_window.orderBy("utc")
    last_waypoint = WAYPOINTS - 1
    lag_cols = {
        f"from_{name}": lag(name).over(ordered_window)
        for name in ("utc", "lon", "lat", "x", "y")
    }
    speed = distance_m("from_") / expr("(utc - from_utc) / 1000")
    # Add a millimetre to avoid division by zero for stationary trips.
    segment_m = hypot(col("x") - col("from_x"), col("y") - col("from_y")) + 0.001
    segments = (
        trips.withColumn("had_spikes", array_contains("path.is_spike", True))
        .select(*TRIP_KEY, "had_spikes", inline("path"))
        .filter("NOT is_spike")
        .select("*", *project_to_xy())
        .withColumns(lag_cols)
        .filter("from_x IS NOT NULL")
        .withColumn("driven", F.sum(segment_m).over(ordered_window))
        .withColumn("top_speed", F.max(speed).over(trip_window))
        .withColumn(
            "end", col("driven") / F.max("driven").over(trip_window) * last_waypoint
        )
        .withColumn("start", lag("end", 1, 0.0).over(ordered_window))
        .filter(col("top_speed") <= tracks.MAX_SPEED_MPS)
    )
    fraction = "(waypoint - start) / (end - start)"
    interpolated_xy = (
        f"array(from_x + (x - from_x) * {fraction}, from_y + (y - from_y) * {fraction})"
    )
    segment_waypoints = explode_range(
        "IF(start = 0, 0, floor(start) + 1)", "floor(end)"
    )
    return (
        segments.withColumn("waypoint", segment_waypoints)
        .groupBy(*TRIP_KEY, "had_spikes")
        .agg(
            expr(
                f"flatten(sort_array(collect_list((waypoint, {interpolated_xy} AS xy))).xy) AS shape"
            )
        )
    )


def _assign_clusters(shapes: DataFrame, radius_m: float) -> DataFrame:
    """Assign every trip the ``cluster_id`` of a representative within the radius."""
    centroid_cols = {
        name: expr(f"({' + '.join(f'shape[{i}]' for i in indices)}) / {len(indices)}")
        for name, indices in _CENTRES.items()
    }
    unassigned = stage(
        shapes.withColumns(centroid_cols | {"trip": xxhash64(*TRIP_KEY)})
    )
    assignments = []
    for iteration in itertools.count():
        # Double the candidates per tile so that even tiles with many routes need few iterations.
        candidates = _select_candidate_representatives(
            unassigned, radius_m, 2**iteration
        )
        suppressed = _join_within_radius(candidates, candidates, radius_m).filter(
            "other_backers > backers OR (other_backers = backers AND other_trip > trip)"
        )
        representatives = restage(
            candidates.join(suppressed.select("trip"), "trip", "left_anti"), candidates
        )
        nearest = (
            _join_within_radius(representatives, unassigned, radius_m)
            .groupBy(
                *[col(f"other_{name}").alias(name) for name in (*TRIP_KEY, "shape")]
            )
            .agg(
                F.min(struct("deviation_m", col("trip").alias("cluster_id"))).alias(
                    "nearest"
                )
            )
            .select(*TRIP_KEY, "shape", "nearest.*")
            .withColumn("is_representative", col("cluster_id") == xxhash64(*TRIP_KEY))
        )
        assignments.append(restage(nearest, representatives))
        unassigned = restage(
            unassigned.join(assignments[-1], TRIP_KEY, "left_anti"), unassigned
        )
        if unassigned.isEmpty():
            release(unassigned)
            return reduce(lambda a, b: a.union(b), assignments)


def _select_candidate_representatives(
    trips: DataFrame, radius_m: float, buckets_per_tile: int
) -> DataFrame:
    """Return each bucket's size and the trip nearest its mean shape, preferring spike-free ones."""
    tiles = [tile_index(name, radius_m) for name in _CENTRES]
    bucketed = trips.withColumn(
        "lot", xxhash64(*tiles, pmod("trip", lit(buckets_per_tile)))
    )
    mean_sql = ", ".join(f"round(avg(shape[{i}]))" for i in range(2 * WAYPOINTS))
    bucket_stats = stage(
        bucketed.groupBy("lot").agg(
            expr(f"array({mean_sql}) AS mean"), count("*").alias("backers")
        )
    )
    sort_key = struct("had_spikes", expr(_rms_distance_sql("mean")), "trip")
    best_trip = min_by(struct("trip", "shape", *_CENTRES), sort_key).alias("best")
    candidates = (
        bucketed.join(bucket_stats, "lot").groupBy("lot", "backers").agg(best_trip)
    )
    return restage(candidates.select("backers", "best.*"), bucket_stats)


def _join_within_radius(
    trips: DataFrame, other_trips: DataFrame, radius_m: float
) -> DataFrame:
    # At worst all deviation is in one half, shifting that half's centroid by sqrt(2) * radius_m.
    pairs = join_nearby(
        trips, other_trips, dict.fromkeys(_CENTRES, math.sqrt(2) * radius_m)
    )
    pairs = pairs.withColumn("deviation_m", expr(_rms_distance_sql("other_shape")))
    return pairs.filter(col("deviation_m") <= radius_m)


def _rms_distance_sql(other_col: str) -> str:
    sum_of_squares = " + ".join(
        f"pow(shape[{i}] - {other_col}[{i}], 2)" for i in range(2 * WAYPOINTS)
    )
    return f"sqrt(({sum_of_squares}) / {WAYPOINTS})"
