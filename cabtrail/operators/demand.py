"""Spatial and temporal aggregations of pickups and drop-offs."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    row_number,
    sqrt,
    timestamp_millis,
    try_divide,
    window,
)

from cabtrail.functions import clock, geohash
from cabtrail.functions.geo import CITY_BBOX, BoundingBox
from cabtrail.operators.graphs import connected_components
from cabtrail.scratch import stage

_HOURS_PER_DAY = 24


def build_heat_map(deltas: DataFrame, cell_length: int = 6) -> DataFrame:
    """Count pickups, drop-offs and vacant taxis per cell and half hour from pings with ``delta``."""
    return (
        deltas.groupBy(
            geohash.cell(cell_length).alias("cell_id"),
            clock.window_start(clock.HALF_HOUR_MS).alias("window_start"),
        )
        .agg(
            *_change_counts(),
            expr("count(DISTINCT IF(passenger <= 0, taxi_id, NULL)) AS n_vacant_taxis"),
        )
        .withColumn("pickups_per_vacant", try_divide("n_pickups", "n_vacant_taxis"))
    )


def count_by_sliding_window(
    changes: DataFrame,
    cell_length: int = 5,
    window_duration: str = "30 minutes",
    slide_duration: str = "10 minutes",
) -> DataFrame:
    """Count pickups and drop-offs per cell and sliding window."""
    return (
        changes.groupBy(
            geohash.cell(cell_length).alias("cell_id"),
            window(timestamp_millis("utc"), window_duration, slide_duration),
        )
        .agg(*_change_counts())
        .selectExpr(
            "cell_id",
            "unix_millis(window.start) AS window_start",
            "n_pickups",
            "n_dropoffs",
        )
    )


def find_top_cells(pickups: DataFrame, k: int = 10, cell_length: int = 7) -> DataFrame:
    """Return the top ``k`` cells by pickup count for each hour of the day."""
    counts = pickups.groupBy(
        clock.hour_of_day().alias("hour_of_day"),
        geohash.cell(cell_length).alias("cell_id"),
    ).agg(count("*").alias("n_pickups"), count_distinct("taxi_id").alias("n_taxis"))
    rank_window = Window.partitionBy("hour_of_day").orderBy(
        desc("n_pickups"), "cell_id"
    )
    return (
        counts.withColumn("pos", row_number().over(rank_window))
        .filter(col("pos") <= k)
        .select("hour_of_day", "pos", "cell_id", "n_pickups", "n_taxis")
    )


def find_hotspots(
    pickups: DataFrame, cell_length: int = 7, min_pickups: int = 3
) -> DataFrame:
    """Cluster adjacent dense cells into hotspots, returning one row per dense cell."""
    dense_cells = stage(
        pickups.groupBy(
            geohash.grid_column(cell_length).alias("x"),
            geohash.grid_row(cell_length).alias("y"),
        )
        .agg(count("*").alias("n_pickups"))
        .filter(col("n_pickups") >= min_pickups)
        .withColumn("node", geohash.encode_geohash(cell_length, "x", "y"))
    )
    edges = (
        dense_cells.select(
            "*", _explode_offsets([(0, 1), (1, -1), (1, 0), (1, 1)], "dx", "dy")
        )
        .selectExpr("node AS src", "x + dx AS x", "y + dy AS y")
        .join(dense_cells.selectExpr("node AS dst", "x", "y"), ["x", "y"])
    )
    cells = dense_cells.join(connected_components(edges), "node", "left").selectExpr(
        "node AS cell_id", "n_pickups", "coalesce(component, node) AS hotspot_id"
    )
    totals = cells.groupBy("hotspot_id").agg(
        count("*").alias("hotspot_cells"), F.sum("n_pickups").alias("hotspot_pickups")
    )
    return cells.join(totals, "hotspot_id").select(*cells.columns, *totals.columns[1:])


def compute_dropoff_scores(
    trips: DataFrame, cell_length: int = 6, bbox: BoundingBox = CITY_BBOX
) -> DataFrame:
    """Compute Getis-Ord Gi* for drop-offs per cell and hour of day on the grid covering ``bbox``.

    Empty (cell, hour) bins contribute nothing to the sums, so only their count is needed.
    """
    x_range, y_range = geohash.grid_span(cell_length, bbox)
    n = len(x_range) * len(y_range) * _HOURS_PER_DAY
    bins = stage(
        trips.groupBy(
            geohash.grid_column(cell_length, "dropoff_lon").alias("x"),
            geohash.grid_row(cell_length, "dropoff_lat").alias("y"),
            clock.hour_of_day("dropoff_utc").alias("hour_of_day"),
        ).agg(count("*").alias("n_dropoffs"))
    )
    total, sum_squares = bins.selectExpr(
        "sum(n_dropoffs)", "sum(pow(n_dropoffs, 2))"
    ).first()
    mean = (total or 0) / n
    stddev = max((sum_squares or 0) / n - mean**2, 0) ** 0.5

    neighbourhoods = (
        bins.select(
            "*", _explode_offsets(product((-1, 0, 1), repeat=3), "dx", "dy", "dh")
        )
        .groupBy(
            expr("x + dx").alias("x"),
            expr("y + dy").alias("y"),
            expr(f"pmod(hour_of_day + dh, {_HOURS_PER_DAY})").alias("hour_of_day"),
        )
        .agg(F.sum("n_dropoffs").alias("neighbourhood_dropoffs"))
    )
    w = 3.0 * _neighbourhood_size("x", x_range) * _neighbourhood_size("y", y_range)
    z_score = try_divide(
        col("neighbourhood_dropoffs") - mean * w,
        stddev * sqrt((n * w - w * w) / (n - 1)),
    )
    return bins.join(neighbourhoods, ["x", "y", "hour_of_day"]).select(
        geohash.encode_geohash(cell_length, "x", "y").alias("cell_id"),
        "hour_of_day",
        "n_dropoffs",
        "neighbourhood_dropoffs",
        z_score.alias("z_score"),
    )


def _change_counts() -> list[Column]:
    return [
        expr("count_if(delta > 0) AS n_pickups"),
        expr("count_if(delta < 0) AS n_dropoffs"),
    ]


def _explode_offsets(offsets, *aliases: str) -> Column:
    return inline(expr(f"array({', '.join(map(str, offsets))})")).alias(*aliases)


def _neighbourhood_size(column: str, span: range) -> Column:
    return expr(
        f"least({column} + 1, {span[-1]}) - greatest({column} - 1, {span[0]}) + 1"
    )
