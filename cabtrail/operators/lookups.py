"""Batch lookups over ping history. All matching is done with equi-joins on tiles."""

import heapq
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnotnull, lit, row_number

from cabtrail.functions.clock import HALF_HOUR_MS, MINUTE_MS
from cabtrail.functions.geo import CITY_BBOX, BoundingBox, distance_m, is_valid_position
from cabtrail.functions.tiles import explode_range, explode_tiles, tile_index
from cabtrail.operators import tracks
from cabtrail.operators.joins import semi_join, join_nearby, plan_radius_fractions
from cabtrail.operators.ordered import with_position
from cabtrail.scratch import stage

_AREA_TILE_DEGREES = 2.0**-5
# Period widths of 2**n ms: roughly 1 hour, 1.5 days, 7 weeks, and unbounded.
_PERIOD_BITS = (22, 27, 32, 63)
_MAX_PERIODS = 8
_MAX_LISTED_PERIODS = 100_000
_MAX_SKIPPED_GAPS = 32

_SMALL_FLEET_THRESHOLD = 500


def find_taxis_in_areas(
    pings: DataFrame, requests: DataFrame, bbox: BoundingBox = CITY_BBOX
) -> DataFrame:
    """Find the taxis seen in each request's bounding box and time range.

    ``pings`` must lie within ``bbox``. Each request is bucketed by map tile and by a few periods of
    the smallest width its range allows, so even a global, all-time request explodes to a bounded
    number of rows. The scan is pruned to those periods. It cannot be pruned by location, because a
    correction can change a ping's position.
    """
    period_spans = {
        bits: f"shiftright(to_utc - 1, {bits}) - shiftright(from_utc, {bits})"
        for bits in _PERIOD_BITS
    }
    width_cases = " ".join(
        f"WHEN {n} < {_MAX_PERIODS} THEN {bits}" for bits, n in period_spans.items()
    )
    buckets = (
        requests.filter(
            "min_lon <= max_lon AND min_lat <= max_lat AND from_utc < to_utc"
        )
        .filter("NOT isnan(max_lon) AND NOT isnan(max_lat)")
        .withColumn("bits", expr(f"CASE {width_cases} END"))
        .withColumn(
            "period",
            explode_range("shiftright(from_utc, bits)", "shiftright(to_utc - 1, bits)"),
        )
    )
    widths, scan_filter = _get_period_widths_and_filter(buckets)
    points = tracks.deduplicate_pings(pings.filter(scan_filter))
    points = points.withColumn("bits", explode(lit(widths).cast("array<int>")))
    points = points.withColumn("period", expr("shiftright(utc, bits)"))
    for axis, low, high in (
        ("lon", bbox.min_lon, bbox.max_lon),
        ("lat", bbox.min_lat, bbox.max_lat),
    ):
        clipped = f"greatest(min_{axis}, {low}D)", f"least(max_{axis}, {high}D)"
        buckets = buckets.withColumn(
            f"tile_{axis}", explode_tiles(*clipped, _AREA_TILE_DEGREES)
        )
        points = points.withColumn(f"tile_{axis}", tile_index(axis, _AREA_TILE_DEGREES))
    return (
        points.join(stage(buckets), ["bits", "period", "tile_lon", "tile_lat"])
        .filter(
            "lon >= min_lon AND lon <= max_lon AND lat >= min_lat AND lat <= max_lat"
        )
        .filter("utc >= from_utc AND utc < to_utc")
        .groupBy("request_id", "taxi_id")
        .agg(
            count("*").alias("n_points"),
            F.min("utc").alias("first_utc"),
            F.max("utc").alias("last_utc"),
        )
    )


def _get_period_widths_and_filter(buckets: DataFrame) -> tuple[list[int], Column]:
    """Return the period widths in use and a scan filter covering all requested periods."""
    periods = (
        buckets.select("bits", "period")
        .distinct()
        .limit(_MAX_LISTED_PERIODS + 1)
        .collect()
    )
    if len(periods) > _MAX_LISTED_PERIODS:
        return list(_PERIOD_BITS), lit(True)
    ranges = sorted(
        (period << bits, ((period + 1) << bits) - 1) for bits, period in periods
    )
    starts = [start for start, _ in ranges]
    ends = list(accumulate((end for _, end in ranges), max))
    gaps = [
        (end, start)
        for end, start in zip([-1, *ends], [*starts, 2**63])
        if start > end + 1
    ]
    largest_gaps = heapq.nlargest(
        _MAX_SKIPPED_GAPS, gaps, key=lambda gap: gap[1] - gap[0]
    )
    gap_filters = (
        f"(utc <= {end}L OR utc > {start - 1}L)" for end, start in largest_gaps
    )
    return sorted({bits for bits, _ in periods}), expr(
        " AND ".join(gap_filters) or "true"
    )


def lookup_trajectories(pings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the track points for each request's taxi and time range, numbered in time order.

    Requests are joined only to the half-hour periods in which the taxi has data, so an unbounded
    range adds no extra cost.
    """
    join_keys = ["taxi_id", "period"]
    track = stage(
        tracks.deduplicate_pings(semi_join(pings, requests, ["taxi_id"])).selectExpr(
            "taxi_id",
            f"utc DIV {HALF_HOUR_MS} AS period",
            "utc",
            "lon",
            "lat",
            "passenger",
        )
    )
    periods = requests.join(track.select(*join_keys).distinct(), "taxi_id").filter(
        f"period >= from_utc DIV {HALF_HOUR_MS} AND period <= to_utc DIV {HALF_HOUR_MS}"
    )
    points = stage(
        track.join(periods, join_keys)
        .filter("utc >= from_utc AND utc < to_utc")
        .select("request_id", "utc", "lon", "lat", "passenger")
    )
    return with_position(points, ["request_id"], ["utc"]).selectExpr(
        "request_id", "utc", "CAST(pos AS INT) AS pos", "lon", "lat", "passenger"
    )


def lookup_positions(pings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested taxi's position at ``from_utc``: exact, interpolated or unknown.

    The requested timestamps are unioned with the track points, and a window finds the points on
    either side of each timestamp.
    """
    gap_ms = tracks.MAX_GAP_MS
    request_times = (
        requests.filter("from_utc > 0")
        .selectExpr("taxi_id", "from_utc AS utc")
        .distinct()
    )
    candidate_pings = semi_join(
        pings.withColumn("period", expr(f"utc DIV {gap_ms}")),
        request_times.withColumn(
            "period", explode_range(f"utc DIV {gap_ms} - 1", f"utc DIV {gap_ms} + 1")
        ),
        ["taxi_id", "period"],
    )
    points = tracks.deduplicate_pings(candidate_pings).selectExpr(
        "taxi_id", "utc", "(utc, lon, lat) AS point"
    )

    def get_adjacent_points(window: WindowSpec) -> dict[str, Column]:
        exact_or_earlier = F.max("point").over(window)
        return {
            "a": exact_or_earlier,
            "b": expr("lead(point) IGNORE NULLS").over(window),
        }

    merged = points.unionByName(request_times.dropna(), allowMissingColumns=True)
    positions = (
        tracks.with_track_window_columns(merged, get_adjacent_points, gap_ms, gap_ms)
        .filter(f"point IS NULL AND (a.utc = utc OR b.utc - a.utc <= {gap_ms})")
        .select(
            "taxi_id",
            col("utc").alias("from_utc"),
            expr("IF(a.utc = utc, 'exact', 'interpolated') AS status"),
            *[
                tracks.interpolate(name, "utc", "a.", "b.").alias(name)
                for name in ("lon", "lat")
            ],
        )
    )
    return requests.join(positions, ["taxi_id", "from_utc"], "left").selectExpr(
        "request_id", "coalesce(status, 'unknown') AS status", "lon", "lat"
    )


def find_nearest_vacant_taxis(
    track: DataFrame,
    requests: DataFrame,
    k: int = 3,
    radius_m: float = 2_000,
    max_age_ms: int = 2 * MINUTE_MS,
    bbox: BoundingBox = CITY_BBOX,
    small_crowd: int = _SMALL_FLEET_THRESHOLD,
) -> DataFrame:
    """Find the ``k`` nearest taxis last seen vacant for each request's location and time.

    For a dense fleet, the search starts with a small radius and expands only for requests with
    fewer than ``k`` matches, so the cost scales with ``k`` rather than the number of taxis in range.
    """
    # An observation is valid until the taxi's next point or until it expires. Timestamping it at
    # the midpoint of its maximum lifetime puts every request it can match within max_age_ms / 2.
    observations = stage(
        tracks.with_next(track, reach_ms=max_age_ms)
        .filter("passenger <= 0")
        .selectExpr(
            "taxi_id",
            "lon",
            "lat",
            "utc AS seen_utc",
            "next_utc",
            f"utc + {max_age_ms / 2}D AS utc",
        )
    )
    by_distance = Window.partitionBy("request_id").orderBy(
        "distance_m", "other_taxi_id"
    )
    pending = requests.filter(isnotnull("utc") & is_valid_position())
    results = []
    extent = dict(
        zip(("utc", "lon", "lat"), (MINUTE_MS, *bbox.reach_degrees(2 * radius_m)))
    )
    for fraction in plan_radius_fractions(observations, extent, small_crowd):
        search_radius_m = fraction * radius_m
        lon_radius, lat_radius = bbox.reach_degrees(search_radius_m)
        tolerances = {"utc": max_age_ms / 2, "lon": lon_radius, "lat": lat_radius}
        matches = (
            join_nearby(pending, observations, tolerances)
            .withColumn("distance_m", distance_m("", "other_"))
            .filter(
                f"distance_m <= {search_radius_m} AND (utc >= other_next_utc) IS NOT TRUE"
            )
            .withColumn("pos", row_number().over(by_distance))
            .filter(col("pos") <= k)
            .selectExpr(
                "request_id",
                "pos",
                "other_taxi_id AS taxi_id",
                "other_seen_utc AS seen_utc",
                "distance_m",
            )
        )
        if fraction < 1:
            matches = stage(matches)
            completed_ids = matches.filter(col("pos") == k).select("request_id")
            matches = matches.join(completed_ids, "request_id", "left_semi")
            pending = stage(pending.join(completed_ids, "request_id", "left_anti"))
        results.append(matches)
    return reduce(lambda a, b: a.unionByName(b), results)
