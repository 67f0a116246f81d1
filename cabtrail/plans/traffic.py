"""Query plans for fleet utilisation and traffic flow analysis."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail.jobs.exports import export_taxi_sketches
from cabtrail.operators import traffic
from cabtrail.plans.inputs import load_city_pings, load_city_track
from cabtrail.scratch import create_scratch_dir
from cabtrail.sources.tables import read_table


def taxi_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each taxi's occupied and vacant time and distance per day."""
    return traffic.compute_daily_utilisation(load_city_track(spark, data_dir))


def congestion_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's speed by hour of day with its free-flow speed."""
    return traffic.compute_congestion(load_city_track(spark, data_dir))


def speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles of moving taxis per cell and hour of day."""
    return traffic.compute_speed_percentiles(load_city_pings(spark, data_dir))


def distinct_taxis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct taxis per cell and day from stored sketches, then roll up the sketches."""
    sketches_df = export_taxi_sketches(
        read_table(spark, data_dir, "pings"), create_scratch_dir(spark)
    )
    return traffic.roll_up_sketches(sketches_df)


def cell_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a density map at every cell resolution, from coarse to fine."""
    return traffic.cell_pyramid(load_city_track(spark, data_dir))


def cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed graph of transitions between cells, with volumes and speeds."""
    return traffic.build_transition_graph(load_city_track(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by their centrality in the transition graph."""
    return traffic.compute_flow_rank(cell_transitions(spark, data_dir))


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest travel time from the five busiest cells to every reachable cell."""
    return traffic.compute_travel_times(cell_transitions(spark, data_dir))


def flow_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into regions so that most taxi movement stays within a region."""
    return traffic.flow_regions(cell_transitions(spark, data_dir))
