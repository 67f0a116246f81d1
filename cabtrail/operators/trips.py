"""Extraction and analysis of passenger trips and the vacant search periods between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from cabtrail.functions import clock, geohash
from cabtrail.functions.geo import CITY_BBOX, BoundingBox, distance_m
from cabtrail.functions.tiles import explode_range
from cabtrail.operators.joins import join_nearby
from cabtrail.operators.percentiles import histogram, compute_percentiles
from cabtrail.operators.runs import find_runs
from cabtrail.operators.tracks import MAX_GAP_MS
from cabtrail.scratch import stage

TRIP_KEY = ["taxi_id", "pickup_utc"]

# Splitting a track after every vacant point yields single vacant points and complete trips.
AFTER_VACANT = "prev_passenger <= 0"
IS_TRIP = "first_passenger > 0 AND last_passenger <= 0"


def passenger_trips(track: DataFrame, path: Sequence[str] = ()) -> DataFrame:
    """Extract completed trips with no long gaps, from pick-up to the next vacant point.

    Any columns named in ``path`` are collected for all points of each trip, in time order.
    """
    runs = find_runs(
        track.filter("passenger IS NOT NULL"),
        ["taxi_id"],
        breaks=f"{AFTER_VACANT} OR gap_ms > {MAX_GAP_MS}",
        keep=f"{IS_TRIP} AND coalesce(before_passenger, 0) <= 0",
        carry=["passenger"],
        path=path,
    )
    return runs.selectExpr(
        "taxi_id",
        *[f"first_{name} AS pickup_{name}" for name in ("utc", "lon", "lat")],
        *[f"last_{name} AS dropoff_{name}" for name in ("utc", "lon", "lat")],
        "n_points",
        "distance_m",
        *(["path"] if path else []),
    )


def compute_search_times(track: DataFrame, cell_length: int = 6) -> DataFrame:
    """Compute the cruising time and distance to the next pick-up, per drop-off cell."""
    searches = find_runs(
        track.filter("passenger IS NOT NULL"),
        ["taxi_id"],
        breaks=f"prev_passenger > 0 OR gap_ms > {MAX_GAP_MS}",
        keep="before_passenger > 0 AND first_passenger <= 0 AND last_passenger > 0",
        carry=["passenger"],
    ).select(
        geohash.cell(cell_length, "first_lon", "first_lat").alias("cell_id"),
        expr("last_utc - first_utc AS search_ms"),
        "distance_m",
    )
    counts = histogram(
        searches, ["cell_id"], "search_ms", "sum(distance_m) AS cruise_m"
    )
    return compute_percentiles(
        counts,
        ["cell_id"],
        "search_ms",
        "sum(n) AS n_searches",
        "sum(cruise_m) / sum(n) AS mean_cruise_m",
        median_search_ms=50,
    ).select("cell_id", "n_searches", "median_search_ms", "mean_cruise_m")


def origin_destination_matrix(trips: DataFrame, cell_length: int = 5) -> DataFrame:
    """Count trips between cells by hour of day, with their median duration and mean distance."""
    group_keys = ["origin_cell", "destination_cell", "hour_of_day"]
    od_trips = _with_end_cells(trips, cell_length).withColumns(
        {
            "hour_of_day": clock.hour_of_day("pickup_utc"),
            "duration_ms": expr("dropoff_utc - pickup_utc"),
        }
    )
    matrix = compute_percentiles(
        histogram(od_trips, group_keys, "duration_ms", "sum(distance_m) AS total_m"),
        group_keys,
        "duration_ms",
        "sum(n) AS n_trips",
        "sum(total_m) / sum(n) AS mean_distance_m",
        median_duration_ms=50,
    )
    origin_total = F.sum("n_trips").over(
        Window.partitionBy("origin_cell", "hour_of_day")
    )
    return matrix.withColumn("origin_share", col("n_trips") / origin_total)


def find_detours(
    trips: DataFrame, cell_length: int = 6, min_peers: int = 3, factor: float = 1.5
) -> DataFrame:
    """Flag trips longer than ``factor`` times the median distance between the same two cells."""
    od_keys = ["origin_cell", "destination_cell"]
    od_trips = stage(
        _with_end_cells(trips, cell_length).select(*TRIP_KEY, *od_keys, "distance_m")
    )
    medians = compute_percentiles(
        od_trips.withColumn("n", lit(1)),
        od_keys,
        "distance_m",
        "sum(n) AS n_peers",
        usual_m=50,
    )
    is_detour = (col("n_peers") >= min_peers) & (
        col("distance_m") > factor * col("usual_m")
    )
    return od_trips.join(stage(medians), od_keys).select(
        *TRIP_KEY, "distance_m", "n_peers", "usual_m", is_detour.alias("is_detour")
    )


def compute_trip_concurrency(
    trips: DataFrame, window_ms: int = clock.HALF_HOUR_MS
) -> DataFrame:
    """Compute the active trip count, total trip time and peak concurrency within each window.

    Trips are clipped to each window they overlap, so no running count crosses a window, and each
    window sorts at most one row per millisecond.
    """
    windows = explode_range(
        f"pickup_utc DIV {window_ms}", f"(dropoff_utc - 1) DIV {window_ms}"
    )
    events = (
        trips.withColumn("window", windows)
        .withColumn("window_start", col("window") * window_ms)
        .selectExpr(
            "window_start",
            f"""stack(2, greatest(pickup_utc, window_start), 1,
                         least(dropoff_utc, window_start + {window_ms}), -1) AS (utc, change)""",
        )
        .groupBy("window_start", "utc")
        .agg(F.sum("change").alias("change"), expr("count_if(change > 0) AS n_starts"))
    )
    active_count = F.sum("change").over(
        Window.partitionBy("window_start").orderBy("utc")
    )
    return (
        events.withColumn("under_way", active_count)
        .groupBy("window_start")
        .agg(
            F.sum("n_starts").alias("n_trips"),
            F.max("under_way").alias("peak_trips"),
            expr("max_by(utc, struct(under_way, -utc)) AS peak_utc"),
            expr("sum(change * (window_start - utc)) AS trip_ms"),
        )
    )


def frequent_routes(
    track: DataFrame,
    cell_length: int = 6,
    route_lengths: range = range(3, 7),
    min_trips: int = 2,
    support_divisor: int = 1_000,
) -> DataFrame:
    """Find the cell sequences that occur in at least one in ``support_divisor`` trips."""
    geohashed = track.withColumn("cell", geohash.cell(cell_length))
    trip_cells = passenger_trips(geohashed, path=["cell"]).selectExpr(
        "path.cell AS cells"
    )
    paths = stage(
        trip_cells.selectExpr(
            "filter(cells, (cell, i) -> NOT cell <=> get(cells, i - 1)) AS cells"
        )
    )
    routes = (
        paths.withColumn("n_cells", explode(lit(list(route_lengths))))
        .filter("size(cells) >= n_cells")
        .selectExpr(
            """explode(array_distinct(transform(
                sequence(1, size(cells) - n_cells + 1),
                start -> array_join(slice(cells, start, n_cells), '>')))) AS route""",
            "n_cells",
        )
    )
    min_support = max(min_trips, -(-paths.count() // support_divisor))
    route_counts = routes.groupBy("route", "n_cells").agg(count("*").alias("n_trips"))
    return route_counts.filter(col("n_trips") >= min_support)


def find_ride_share_matches(
    trips: DataFrame,
    radius_m: float = 500,
    max_wait_ms: int = 5 * clock.MINUTE_MS,
    box: BoundingBox = CITY_BBOX,
) -> DataFrame:
    """Count each trip's ride-share matches and identify the one closest in pick-up time.

    A match is another taxi's trip with a nearby pick-up and drop-off and a similar pick-up time.
    """
    lon_tolerance, lat_tolerance = box.reach_degrees(radius_m)
    tolerances = {
        "pickup_utc": max_wait_ms,
        "pickup_lon": lon_tolerance,
        "pickup_lat": lat_tolerance,
        "dropoff_lon": lon_tolerance,
        "dropoff_lat": lat_tolerance,
    }
    endpoints = stage(trips.select("taxi_id", *tolerances))
    closest = "min(struct(abs(other_pickup_utc - pickup_utc), other_taxi_id, other_pickup_utc))"
    matches = (
        join_nearby(endpoints, endpoints, tolerances)
        .filter("taxi_id != other_taxi_id")
        .filter(distance_m("pickup_", "other_pickup_") <= radius_m)
        .filter(distance_m("dropoff_", "other_dropoff_") <= radius_m)
        .groupBy(*TRIP_KEY)
        .agg(count("*").alias("n_partners"), expr(closest).alias("closest"))
    )
    return endpoints.join(matches, TRIP_KEY, "left").selectExpr(
        *TRIP_KEY,
        "coalesce(n_partners, 0) AS n_partners",
        "closest.other_taxi_id AS partner_taxi_id",
        "closest.other_pickup_utc AS partner_pickup_utc",
    )


def _with_end_cells(trips: DataFrame, cell_length: int) -> DataFrame:
    return trips.withColumns(
        {
            "origin_cell": geohash.cell(cell_length, "pickup_lon", "pickup_lat"),
            "destination_cell": geohash.cell(cell_length, "dropoff_lon", "dropoff_lat"),
        }
    )
