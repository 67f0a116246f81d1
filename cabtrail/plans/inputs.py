"""Loaders for the input DataFrames shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail.functions.geo import BoundingBox
from cabtrail.operators import filters, tracks, trips
from cabtrail.operators.parsing import FeedConfig
from cabtrail.sources.tables import read_messages, read_table


def load_feed_pings(
    spark: SparkSession, data_dir: str, bbox: BoundingBox | None = None
) -> DataFrame:
    """Load valid pings from the recorded feed, optionally filtered to ``bbox``."""
    config = FeedConfig(bbox)
    return config.kept(config.parse(read_messages(spark, data_dir))).drop("line")


def load_city_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical pings that have a taxi ID, a timestamp and a position in the city."""
    return filters.usable(read_table(spark, data_dir, "pings"))


def load_city_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load city pings deduplicated by taxi and timestamp, keeping the latest arrival."""
    return tracks.deduplicate_pings(load_city_pings(spark, data_dir))


def load_city_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city's tracks and extract passenger trips."""
    return trips.passenger_trips(load_city_track(spark, data_dir))
