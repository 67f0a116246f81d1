"""Predict trip duration from the pickup location, drop-off location and start time.

A ridge regression learns the ratio of the actual duration to a heuristic baseline. It is fitted in
log space, so it targets the typical trip and never predicts a negative duration.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabtrail.functions import clock
from cabtrail.functions.geo import (
    CITY_BBOX,
    METRES_PER_DEGREE_LON,
    METRES_PER_DEGREE_LAT,
)
from cabtrail.models.features import add_prior_examples, with_feature_vector
from cabtrail.operators.tracks import MAX_SPEED_MPS

_BASELINE_DURATION_S = "(40 + 120 * (east_km + north_km))"
_FEATURES = (
    "ln(0.1 + east_km + north_km)",
    "pow(ln(0.1 + east_km + north_km), 2)",
    "east_km / (0.1 + east_km + north_km)",
    "least(east_km, north_km) / (0.1 + east_km + north_km)",
    "ln(1 + least(pickup_out_km, dropoff_out_km))",
    "ln(1 + greatest(pickup_out_km, dropoff_out_km))",
    *[f"double(hour_of_day = {hour})" for hour in range(24)],
)


def train(trips: DataFrame, path: str) -> None:
    """Fit the model on trips with a plausible speed and save it to a new directory."""
    examples = (
        _extract_trip_features(trips)
        .filter(f"distance_m <= {MAX_SPEED_MPS} * actual_s")
        .selectExpr(
            "features",
            f"ln(actual_s / {_BASELINE_DURATION_S}) AS label",
            "1D AS weight",
        )
    )
    regression = LinearRegression(weightCol="weight", regParam=0.003, solver="normal")
    regression.fit(add_prior_examples(examples, len(_FEATURES), -1.0, 1.0)).save(path)


def predict(trips: DataFrame, path: str) -> DataFrame:
    """Return actual and predicted trip durations in seconds, using the model at ``path``."""
    scored = LinearRegressionModel.load(path).transform(
        with_feature_vector(_extract_trip_features(trips))
    )
    # The model extrapolates poorly, so clamp the log ratio to [-3, 3].
    prediction_expr = f"{_BASELINE_DURATION_S} * exp(least(greatest(prediction, -3), 3)) AS predicted_s"
    return scored.selectExpr("taxi_id", "pickup_utc", "actual_s", prediction_expr)


def _extract_trip_features(trips: DataFrame) -> DataFrame:
    centre_lon = (CITY_BBOX.min_lon + CITY_BBOX.max_lon) / 2
    centre_lat = (CITY_BBOX.min_lat + CITY_BBOX.max_lat) / 2
    centre_distance_exprs = [
        f"hypot(({endpoint}_lon - {centre_lon}) * {METRES_PER_DEGREE_LON}, ({endpoint}_lat - {centre_lat}) * {METRES_PER_DEGREE_LAT})"
        f" / 1000 AS {endpoint}_out_km"
        for endpoint in ("pickup", "dropoff")
    ]
    return (
        trips.withColumn("hour_of_day", clock.hour_of_day("pickup_utc"))
        .selectExpr(
            "*",
            "(dropoff_utc - pickup_utc) / 1000 AS actual_s",
            f"abs(dropoff_lon - pickup_lon) * {METRES_PER_DEGREE_LON} / 1000 AS east_km",
            f"abs(dropoff_lat - pickup_lat) * {METRES_PER_DEGREE_LAT} / 1000 AS north_km",
            *centre_distance_exprs,
        )
        .withColumn("features", expr(f"array({', '.join(_FEATURES)})"))
    )
