"""Pick-ups, drop-offs, trips and demand."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail.jobs.backfill import backfill_changes
from cabtrail.jobs.exports import export_raw_lines
from cabtrail.operators import demand, occupancy, trips
from cabtrail.plans.inputs import load_city_pings, load_city_track, load_city_trips
from cabtrail.scratch import create_scratch_dir
from cabtrail.sources.tables import read_lines, read_messages

_DELTA_COLUMNS = ("seq", "taxi_id", "utc", "lat", "lon", "delta")


def occupancy_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ping's change in passenger value since the taxi's previous ping."""
    return occupancy.with_delta(load_city_pings(spark, data_dir)).select(
        *_DELTA_COLUMNS
    )


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings where the passenger value changed (pick-ups and drop-offs)."""
    return occupancy.get_occupancy_changes(load_city_pings(spark, data_dir)).select(
        *_DELTA_COLUMNS
    )


def occupancy_changes_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill pick-ups and drop-offs from raw text files, which have no arrival order."""
    output_dir = create_scratch_dir(spark)
    raw_files = export_raw_lines(read_messages(spark, data_dir), output_dir)
    return backfill_changes(read_lines(spark, raw_files), output_dir)


def passenger_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair pick-ups with drop-offs into trips, with their endpoints and distance driven."""
    return load_city_trips(spark, data_dir)


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between cells by hour of day, with their median duration and mean distance."""
    return trips.origin_destination_matrix(load_city_trips(spark, data_dir))


def vacant_search_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long and how far taxis cruise between a drop-off and the next pick-up."""
    return trips.compute_search_times(load_city_track(spark, data_dir))


def concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent trips in each half-hour window."""
    return trips.compute_trip_concurrency(load_city_trips(spark, data_dir))


def detour_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips whose distance is well above the median for their origin-destination pair."""
    return trips.find_detours(load_city_trips(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common routes by mining frequent cell sequences from trips."""
    return trips.frequent_routes(load_city_track(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ride-share candidates: trips with a similar origin, destination and pick-up time."""
    return trips.find_ride_share_matches(load_city_trips(spark, data_dir))


def pickup_dropoff_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pick-ups, drop-offs and vacant taxis per cell and half-hour window."""
    return demand.build_heat_map(occupancy.with_delta(load_city_pings(spark, data_dir)))


def top_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten cells by pick-up count for each hour of the day."""
    return demand.find_top_cells(
        occupancy.get_pickups(load_city_pings(spark, data_dir))
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pick-ups into hot spots, defined as connected components of adjacent dense cells."""
    return demand.find_hotspots(occupancy.get_pickups(load_city_pings(spark, data_dir)))


def dropoff_hot_spot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Getis-Ord Gi* z-scores for drop-off clustering per cell and hour."""
    return demand.compute_dropoff_scores(load_city_trips(spark, data_dir))
