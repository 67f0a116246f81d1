"""Parsing, filtering, binning and down-sampling."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail.functions import geohash
from cabtrail.functions.geo import CITY_BBOX, STRIP_BBOX
from cabtrail.jobs import ingest
from cabtrail.operators import entries, filters, parsing
from cabtrail.plans.inputs import load_city_pings, load_feed_pings
from cabtrail.scratch import create_scratch_dir, stage
from cabtrail.sources.tables import read_messages, read_table

FLEET_ZONE = "Asia/Shanghai"
PREVIEW_ROWS = 20


def parse_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw messages into a typed ping table, excluding invalid lines."""
    return ingest.ingest_pings(
        read_messages(spark, data_dir), create_scratch_dir(spark)
    )


def malformed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid message with its validation error."""
    return ingest.quarantine_lines(
        read_messages(spark, data_dir), create_scratch_dir(spark)
    )


def parse_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages permissively, keeping and zero-filling lines with unparseable fields."""
    return ingest.ingest_zero_filled(
        read_messages(spark, data_dir), create_scratch_dir(spark)
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eight-field message's event time in epoch milliseconds, or 0 if unparseable."""
    lines = parsing.get_complete_lines(
        parsing.parse_lines(read_messages(spark, data_dir))
    )
    return lines.selectExpr("seq", "time_text", "coalesce(utc, 0) AS utc")


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's UTC day, minute and half-hour labels, as used in keys."""
    return entries.format_time_labels(read_table(spark, data_dir, "pings")).drop(
        "utc_day_label"
    )


def local_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps in the fleet's time zone and bucket by local day, minute and half hour."""
    parsed = parsing.parse_lines(read_messages(spark, data_dir), FLEET_ZONE)
    return entries.format_time_labels(parsing.get_complete_lines(parsed), FLEET_ZONE)


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ping's geohash at coarse, fine and maximum precision."""
    precisions = geohash.COARSE_PRECISION, geohash.FINE_PRECISION, geohash.MAX_PRECISION
    cell_columns = [
        geohash.cell(precision).alias(f"cell_{precision}") for precision in precisions
    ]
    return read_table(spark, data_dir, "pings").select("seq", *cell_columns)


def simple_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each city ping's trajectory ID, position and time, keyed by cell and minute."""
    return entries.simple_points(load_city_pings(spark, data_dir))


def bbox_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings inside the central strip's bounding box, excluding the boundary."""
    return filters.filter_by_bbox(read_table(spark, data_dir, "pings"), STRIP_BBOX)


def bbox_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings inside the city's bounding box, including the boundary."""
    return filters.filter_by_bbox(read_table(spark, data_dir, "pings"), CITY_BBOX)


def moving_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings from moving taxis."""
    moving = filters.filter_moving(read_table(spark, data_dir, "pings"))
    return moving.select("seq", "taxi_id", "lon", "lat", "speed", "utc")


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first point per coarse cell, by arrival order."""
    return entries.first_per_cell(load_city_pings(spark, data_dir))


def first_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Down-sample historical pings to the first per coarse cell and minute, by arrival order."""
    return entries.first_per_cell_and_window(load_city_pings(spark, data_dir))


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the most recently received valid pings in the central strip."""
    strip_pings = load_feed_pings(spark, data_dir, STRIP_BBOX)
    latest_pings = stage(
        strip_pings.orderBy(strip_pings["seq"].desc()).limit(PREVIEW_ROWS)
    )
    latest_pings.show(PREVIEW_ROWS)
    return latest_pings
