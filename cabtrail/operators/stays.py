"""Stay point detection: where a taxi was stationary, e.g. at a rank, on a break or in traffic."""

from pyspark.sql import DataFrame

from cabtrail.functions.clock import MINUTE_MS
from cabtrail.functions.geo import distance_sql
from cabtrail.operators.runs import find_runs
from cabtrail.operators.tracks import MAX_GAP_MS


def stay_points(
    track: DataFrame, radius_m: float = 100, min_duration_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Find groups of points within ``radius_m`` of their anchor for at least ``min_duration_ms``.

    A group's anchor is its first point, which depends on where the previous group ended, so grouping
    is sequential. However, a step longer than twice the radius always starts a new group. The track
    is split at those steps, and only the slow runs that last long enough are scanned, independently.
    """
    slow_runs = find_runs(
        track,
        ["taxi_id"],
        breaks=f"gap_ms > {MAX_GAP_MS} OR step_m > {2.001 * radius_m}",
        keep=f"last_utc - first_utc >= {min_duration_ms}",
        path=["lon", "lat"],
    )
    anchor = "path[element_at(anchors, -1)]"
    anchor_distance = distance_sql(
        f"{anchor}.lon", f"{anchor}.lat", "path[i].lon", "path[i].lat"
    )
    starts_expr = f"""aggregate(
        sequence(0, size(path) - 1),
        array(0),
        (anchors, i) -> IF({anchor_distance} > {radius_m}, concat(anchors, array(i)), anchors))"""
    groups_expr = """transform(starts, (start, k) ->
        slice(path, start + 1, coalesce(get(starts, k + 1), size(path)) - start))"""
    return (
        slow_runs.selectExpr("taxi_id", "path", f"{starts_expr} AS starts")
        .selectExpr("taxi_id", f"explode({groups_expr}) AS points")
        .selectExpr(
            "taxi_id",
            "points[0].utc AS start_utc",
            "element_at(points, -1).utc AS end_utc",
            "CAST(size(points) AS BIGINT) AS n_points",
            "aggregate(points, 0D, (total, point) -> total + point.lon) / size(points) AS lon",
            "aggregate(points, 0D, (total, point) -> total + point.lat) / size(points) AS lat",
        )
        .filter(f"end_utc - start_utc >= {min_duration_ms}")
    )
