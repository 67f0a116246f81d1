"""Models trained on historical pings. Forecasts use a train/test split at ``CUT_UTC``."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabtrail.functions.clock import DAY_MS
from cabtrail.models import (
    demand,
    next_cell,
    occupancy,
    routes,
    stands,
    streets,
    trip_duration,
)
from cabtrail.operators.occupancy import get_pickups
from cabtrail.plans.inputs import load_city_pings, load_city_track, load_city_trips
from cabtrail.scratch import create_scratch_dir, stage

CUT_UTC = int(datetime(2024, 2, 29, tzinfo=timezone.utc).timestamp()) * 1000


def trip_duration_model(
    spark: SparkSession, data_dir: str, cut: int = CUT_UTC
) -> DataFrame:
    """Predict a trip's duration from its origin, destination and start time."""
    trips = stage(load_city_trips(spark, data_dir))
    model_path = _new_model_path(spark)
    trip_duration.train(trips.filter(col("dropoff_utc") < cut), model_path)
    return trip_duration.predict(trips.filter(col("pickup_utc") >= cut), model_path)


def pickup_demand_forecast(
    spark: SparkSession, data_dir: str, cut: int = CUT_UTC
) -> DataFrame:
    """Forecast the next day's pick-ups per cell and hour, alongside the actual counts."""
    pings = load_city_pings(spark, data_dir)
    model_path = _new_model_path(spark)
    # Filter first to avoid leakage: a late ping could be compared with one from the forecast day.
    demand.train(get_pickups(pings.filter(col("utc") < cut)), model_path)
    pickups = stage(
        demand.with_slot(get_pickups(pings)).select("utc", *demand.SLOT_KEY)
    )
    training_cells = pickups.filter(col("utc") < cut).select("cell_id").distinct()
    next_day_pickups = pickups.filter(col("utc").between(cut, cut + DAY_MS - 1))
    return (
        demand.predict(training_cells, model_path)
        .join(
            next_day_pickups.groupBy(*demand.SLOT_KEY).count(), demand.SLOT_KEY, "left"
        )
        .selectExpr(*demand.SLOT_KEY, "coalesce(count, 0) AS actual", "predicted")
    )


def next_cell_model(
    spark: SparkSession, data_dir: str, cut: int = CUT_UTC
) -> DataFrame:
    """Predict which cell a taxi will enter next."""
    features = stage(next_cell.extract_move_features(load_city_track(spark, data_dir)))
    model_path = _new_model_path(spark)
    next_cell.train(features.filter(col("next_utc") < cut), model_path)
    return next_cell.predict(features.filter(col("utc") >= cut), model_path)


def occupancy_model(
    spark: SparkSession, data_dir: str, cut: int = CUT_UTC
) -> DataFrame:
    """Predict taxi occupancy from motion features alone, to check or replace faulty meters."""
    features = stage(occupancy.extract_point_features(load_city_track(spark, data_dir)))
    model_path = _new_model_path(spark)
    occupancy.train(features.filter(col("utc") < cut), model_path)
    return occupancy.predict(
        features.filter(f"utc >= {cut} AND actual IS NOT NULL"), model_path
    )


def taxi_stand_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twenty taxi stands to minimise the distance to pick-up locations."""
    return stands.place_stands(get_pickups(load_city_pings(spark, data_dir)))


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips by path shape, with a representative route for each cluster."""
    return routes.cluster_routes(load_city_track(spark, data_dir))


def street_map_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer centre lines and junctions from the tracks, and count the points snapped to each."""
    track = stage(
        load_city_track(spark, data_dir).drop("seq", "time_text", "passenger")
    )
    links = stage(streets.infer_links(track))
    return streets.summarize_links(links, streets.snap_to_links(track, links))


def snapped_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap every track point to the nearest centre line of the inferred street map."""
    track = stage(
        load_city_track(spark, data_dir).drop("seq", "time_text", "passenger")
    )
    return streets.snap_to_links(track, streets.infer_links(track))


def _new_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark)}/model"
