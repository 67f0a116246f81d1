"""Predict whether a taxi is occupied from its motion alone.

Occupied taxis drive faster and straighter than cruising ones. A logistic regression uses the speeds
at neighbouring points and the straight-line speeds to them; ``passenger`` is only the label.
"""

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, WindowSpec

from cabtrail.functions.geo import (
    METRES_PER_DEGREE_LON,
    METRES_PER_DEGREE_LAT,
    valid_speed_mps,
)
from cabtrail.models.features import add_prior_examples, with_feature_vector
from cabtrail.operators.tracks import (
    MAX_GAP_MS,
    MAX_SPEED_MPS,
    with_track_window_columns,
    neighbour_columns,
)

_NEIGHBOUR_OFFSETS = {
    f"{direction}{steps}_": sign * steps
    for direction, sign in (("back", -1), ("on", 1))
    for steps in (1, 2, 4)
}
# Speeds above this cap, in m/s, carry no additional information about occupancy.
_SPEED_CAP_MPS = 12
_FEATURES = (
    *[
        f"least(coalesce({prefix}mps, 0), {_SPEED_CAP_MPS})"
        for prefix in ("", *_NEIGHBOUR_OFFSETS)
    ],
    *[f"double(coalesce({prefix}mps, 0) < 1)" for prefix in ("", *_NEIGHBOUR_OFFSETS)],
    *[
        f"least(coalesce({prefix}pace, 0), {_SPEED_CAP_MPS})"
        for prefix in _NEIGHBOUR_OFFSETS
    ],
    f"double(greatest(0, {', '.join(f'{prefix}pace' for prefix in _NEIGHBOUR_OFFSETS)}) > {MAX_SPEED_MPS})",
)


def extract_point_features(track: DataFrame) -> DataFrame:
    """Return each track point's motion features and the meter's ``actual`` label, if any."""

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for prefix, offset in _NEIGHBOUR_OFFSETS.items():
            columns |= neighbour_columns(
                window, offset, prefix, ("lon", "lat", "mps"), MAX_GAP_MS
            )
        return columns

    straight_line_speeds = [
        f"hypot(({prefix}lon - lon) * {METRES_PER_DEGREE_LON}, ({prefix}lat - lat) * {METRES_PER_DEGREE_LAT})"
        f" / abs({prefix}utc - utc) * 1000 AS {prefix}pace"
        for prefix in _NEIGHBOUR_OFFSETS
    ]
    speed_cols = [f"{prefix}mps" for prefix in ("", *_NEIGHBOUR_OFFSETS)]
    track_with_speed = track.withColumn("mps", valid_speed_mps())
    return with_track_window_columns(
        track_with_speed, build_neighbour_columns, MAX_GAP_MS, MAX_GAP_MS
    ).selectExpr(
        "taxi_id", "utc", "passenger > 0 AS actual", *speed_cols, *straight_line_speeds
    )


def train(points: DataFrame, path: str) -> None:
    """Fit the model with balanced class weights and save it to a new directory."""
    labelled = points.filter("actual IS NOT NULL")
    positive_rate = labelled.selectExpr(
        "(count_if(actual) + 1) / (count(*) + 2)"
    ).first()[0]
    examples = _with_features(labelled).selectExpr(
        "features",
        "double(actual) AS label",
        f"IF(actual, {1 - positive_rate}D, {positive_rate}D) AS weight",
    )
    # With so few features, Newton's method needs a tenth of the passes of a gradient method.
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="probability",
        regParam=1e-3,
        tol=0.01,
    )
    regression.fit(add_prior_examples(examples, len(_FEATURES), 0.0, 1.0)).save(path)


def predict(points: DataFrame, path: str) -> DataFrame:
    """Return each point's occupancy ``probability``, using the model saved at ``path``."""
    model = GeneralizedLinearRegressionModel.load(path)
    scored = model.transform(with_feature_vector(_with_features(points)))
    return scored.select("taxi_id", "utc", "actual", "probability")


def _with_features(points: DataFrame) -> DataFrame:
    return points.selectExpr("*", f"array({', '.join(_FEATURES)}) AS features")
