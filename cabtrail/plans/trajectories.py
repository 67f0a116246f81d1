"""Query plans for cleaning, transforming and comparing trajectories."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail.jobs.trajectories import clean_tracks
from cabtrail.operators import companions, filters, shared_ids, simplify, stays, tracks
from cabtrail.plans.inputs import load_city_pings, load_city_track
from cabtrail.scratch import create_scratch_dir
from cabtrail.sources.tables import read_table


def remove_gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove GPS outliers whose implied speeds to both neighbouring points are implausible."""
    return clean_tracks(read_table(spark, data_dir, "pings"), create_scratch_dir(spark))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular trajectories to one position per taxi at each minute boundary."""
    return tracks.resample(load_city_track(spark, data_dir)).withColumnRenamed(
        "tick", "minute_utc"
    )


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stay points where a taxi was stationary for at least five minutes."""
    return stays.stay_points(load_city_track(spark, data_dir))


def simplify_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify daily trajectories with a distance tolerance of 50 metres."""
    return simplify.simplify_daily(load_city_track(spark, data_dir))


def co_travelling_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of moving taxis that repeatedly co-occur in the same fine cell and minute."""
    return companions.find_co_travellers(
        filters.filter_moving(load_city_pings(spark, data_dir))
    )


def similar_trajectories_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily trajectories with near-identical coverage, such as convoys or cloned terminals."""
    return companions.find_similar_trajectories(load_city_track(spark, data_dir))


def split_shared_id_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split pings from terminals that share a taxi ID into one track per vehicle."""
    return shared_ids.assign_track_ids(load_city_pings(spark, data_dir))
