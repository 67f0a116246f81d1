"""Spatiotemporal lookups and zone queries."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import lookups, zones
from cabtrail.plans.inputs import load_city_pings, load_city_track
from cabtrail.sources.tables import read_table


def area_time_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the taxis within each request's bounding box and time range."""
    requests = read_table(spark, data_dir, "area_requests")
    return lookups.find_taxis_in_areas(load_city_pings(spark, data_dir), requests)


def trajectory_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered trajectory for each requested taxi and time range."""
    requests = read_table(spark, data_dir, "taxi_requests")
    return lookups.lookup_trajectories(load_city_pings(spark, data_dir), requests)


def position_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position for each requested taxi and timestamp, interpolating between pings."""
    requests = read_table(spark, data_dir, "taxi_requests")
    return lookups.lookup_positions(load_city_pings(spark, data_dir), requests)


def nearest_vacant_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest vacant taxis for each requested location and timestamp."""
    requests = read_table(spark, data_dir, "point_requests")
    return lookups.find_nearest_vacant_taxis(load_city_track(spark, data_dir), requests)


def zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points and taxis per zone and hour."""
    zone_index = zones.build_zone_index(read_table(spark, data_dir, "zones"))
    return zones.zone_traffic(load_city_track(spark, data_dir), zone_index)


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each taxi's visits to each zone, and whether it picked up a passenger there."""
    zone_index = zones.build_zone_index(read_table(spark, data_dir, "zones"))
    return zones.zone_visits(load_city_track(spark, data_dir), zone_index)
