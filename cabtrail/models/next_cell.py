"""Predict the next cell a taxi will enter.

The model counts grid transitions per context, using several combinations of cell, heading and
position within the cell. Prediction uses the observed context with the highest confidence, backing
off from street-specific contexts to general ones. The model's size depends on the map, not on the
number of moves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    degrees,
    expr,
    floor,
    greatest,
    lit,
    pmod,
)

from cabtrail.functions import geohash
from cabtrail.functions.geo import (
    METRES_PER_DEGREE_LON,
    METRES_PER_DEGREE_LAT,
    valid_heading_rad,
)
from cabtrail.operators import tracks, traffic
from cabtrail.operators.traffic import FLOW_CELL_LENGTH

_CONTEXTS = (
    "x, y, compass, part_x, part_y",
    "x, y, compass, part_x DIV 4, part_y DIV 4",
    "x, y, compass",
    "compass, part_x, part_y",
    "compass",
)
_CONTEXT_KEYS = [
    f"xxhash64({level}, {columns})" for level, columns in enumerate(_CONTEXTS)
]
# Pseudo-count added to each context's total, so that rare contexts get low confidence.
_CONFIDENCE_SMOOTHING = 2
_MODEL_SCHEMA = "context BIGINT, vote STRUCT<sureness DOUBLE, dx INT, dy INT>"


def extract_move_features(track: DataFrame) -> DataFrame:
    """Extract context features for each cell transition from its start point and the one before."""
    moves = traffic.get_cell_moves(
        tracks.filter_drivable_steps(tracks.with_neighbours(track, "lon", "lat"))
    )
    inferred_heading = expr(
        f"atan2((lon - prev_lon) * {METRES_PER_DEGREE_LON}, (lat - prev_lat) * {METRES_PER_DEGREE_LAT})"
    )
    quadrant = floor(
        degrees(coalesce(valid_heading_rad(), inferred_heading)) / 90 + 0.5
    )
    width, height = geohash.cell_size(FLOW_CELL_LENGTH)
    x = geohash.grid_column(FLOW_CELL_LENGTH)
    y = geohash.grid_row(FLOW_CELL_LENGTH)
    return moves.select(
        "taxi_id",
        "utc",
        "next_utc",
        x.alias("x"),
        y.alias("y"),
        pmod(quadrant, lit(4)).alias("compass"),
        expr(f"pmod(floor(8 * lon / {width}D), 8) AS part_x"),
        expr(f"pmod(floor(8 * lat / {height}D), 8) AS part_y"),
        (geohash.grid_column(FLOW_CELL_LENGTH, "next_lon") - x).alias("dx"),
        (geohash.grid_row(FLOW_CELL_LENGTH, "next_lat") - y).alias("dy"),
    )


def train(moves: DataFrame, path: str) -> None:
    """Save each context's most frequent transition and its confidence to a new directory."""
    (
        moves.selectExpr(
            f"explode(array({', '.join(_CONTEXT_KEYS)})) AS context", "dx", "dy"
        )
        .groupBy("context", "dx", "dy")
        .agg(count("*").alias("n"))
        .groupBy("context")
        .agg(expr("max(struct(n, dx, dy)) AS best"), F.sum("n").alias("n_all"))
        .selectExpr(
            "context",
            f"struct(best.n / (n_all + {_CONFIDENCE_SMOOTHING}) AS sureness, best.dx, best.dy) AS vote",
        )
        .write.parquet(path)
    )


def predict(moves: DataFrame, path: str) -> DataFrame:
    """Return each move's actual and predicted cell, using the model saved at ``path``."""
    model = moves.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path)
    scored = moves.withColumn("best", expr("struct(0D AS sureness, 0 AS dx, 1 AS dy)"))
    for key in _CONTEXT_KEYS:
        scored = scored.withColumn("context", expr(key)).join(model, "context", "left")
        scored = scored.withColumn("best", greatest("best", "vote")).drop("vote")
    return scored.select(
        "taxi_id",
        "utc",
        geohash.encode_geohash(FLOW_CELL_LENGTH, "x", "y").alias("from_cell"),
        geohash.encode_geohash(FLOW_CELL_LENGTH, "x + dx", "y + dy").alias(
            "actual_cell"
        ),
        geohash.encode_geohash(FLOW_CELL_LENGTH, "x + best.dx", "y + best.dy").alias(
            "predicted_cell"
        ),
    )
