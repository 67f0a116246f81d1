"""Convert pings to key-value store entries and downsample them to the first ping per cell."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, when

from cabtrail.functions import clock, geohash, text
from cabtrail.operators.winners import first_per_key
from cabtrail.schemas import PING_COLUMNS

_POINT_COLUMNS = ("lon", "lat", "utc")


def build_archive_entries(
    pings: DataFrame, cell_length: int = geohash.FINE_PRECISION
) -> DataFrame:
    """Serialise each ping as a payload line, keyed by fine geohash cell, timestamp and taxi."""
    return pings.select(
        text.archive_key(cell_length).alias("row_key"),
        col("taxi_id").alias("qualifier"),
        "seq",
        text.payload().alias("payload"),
    )


def build_daily_entries(pings: DataFrame, zone: str = clock.UTC) -> DataFrame:
    """Return full ping records with their coarse geohash cell, keyed by day and taxi."""
    return pings.select("seq", *PING_COLUMNS).withColumns(
        {
            "traj_id": text.trajectory_id(zone),
            "cell_id": geohash.cell(geohash.COARSE_PRECISION),
        }
    )


def simple_points(
    pings: DataFrame, zone: str = clock.UTC, cell_length: int = geohash.COARSE_PRECISION
) -> DataFrame:
    """Project each ping to its trajectory ID, position and timestamp, keyed by cell and minute."""
    return pings.select(
        concat(geohash.cell(cell_length), clock.minute_label(zone=zone)).alias(
            "row_key"
        ),
        text.index_qualifier().alias("qualifier"),
        text.trajectory_id(zone).alias("traj_id"),
        *_POINT_COLUMNS,
        "seq",
    )


def first_per_cell(
    pings: DataFrame, cell_length: int = geohash.COARSE_PRECISION
) -> DataFrame:
    """Return the first point per cell, by arrival order."""
    keyed = pings.select(
        geohash.cell(cell_length).alias("cell_id"), "taxi_id", "seq", *_POINT_COLUMNS
    )
    return first_per_key(keyed, ["cell_id"]).select(
        "cell_id", "seq", text.trajectory_id().alias("traj_id"), *_POINT_COLUMNS
    )


def first_per_cell_and_window(
    pings: DataFrame,
    cell_length: int = geohash.COARSE_PRECISION,
    window_minutes: int = 1,
    zone: str = clock.UTC,
) -> DataFrame:
    """Return the first point per (cell, time window) row key, by arrival order."""
    keyed = pings.select(
        geohash.cell(cell_length).alias("cell_id"),
        clock.window_start(window_minutes * clock.MINUTE_MS).alias("window_start"),
        "taxi_id",
        "seq",
        *_POINT_COLUMNS,
    )
    return first_per_key(keyed, ["cell_id", "window_start"]).select(
        concat("cell_id", clock.minute_label("window_start", zone)).alias("row_key"),
        "seq",
        text.trajectory_id().alias("traj_id"),
        *_POINT_COLUMNS,
    )


def format_time_labels(df: DataFrame, zone: str = clock.UTC) -> DataFrame:
    """Format day, minute and half-hour labels in ``zone``; missing timestamps get empty labels."""
    timestamps = df.selectExpr("seq", "coalesce(utc, 0) AS utc")
    labels = {
        "day_label": clock.day_label(zone=zone),
        "minute_label": clock.minute_label(zone=zone),
        "window_label": clock.format_timestamp("window_start", zone),
        "utc_day_label": clock.day_label(),
    }
    is_missing = col("utc") == 0
    return timestamps.withColumn(
        "window_start", clock.window_start(clock.HALF_HOUR_MS)
    ).select(
        "seq",
        "utc",
        *[
            when(is_missing, "").otherwise(label).alias(name)
            for name, label in labels.items()
        ],
    )
