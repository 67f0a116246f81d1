"""Forecast pick-up demand per cell and hour of day.

A cell's hourly count is mostly noise, so the model shrinks it towards a prior: the cell's share of
all pick-ups times the citywide hourly profile. The observed count dominates only when it is large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from cabtrail.functions import clock, geohash
from cabtrail.scratch import stage

CELL_LENGTH = 5
SLOT_KEY = ["cell_id", "hour_of_day"]

# The number of pick-ups at which a slot's observed count and the citywide prior have equal weight.
_PRIOR_PICKUPS = 200


def with_slot(pickups: DataFrame) -> DataFrame:
    """Add the ``cell_id`` and ``hour_of_day`` columns."""
    return pickups.withColumns(
        {"cell_id": geohash.cell(CELL_LENGTH), "hour_of_day": clock.hour_of_day()}
    )


def train(pickups: DataFrame, path: str) -> None:
    """Fit daily rates for all 24 hours of each cell with a pick-up and save to a new directory."""
    day = clock.window_start(clock.DAY_MS).alias("day")
    counts = stage(
        with_slot(pickups).groupBy(*SLOT_KEY, day).agg(count("*").alias("n"))
    )

    def sum_counts(alias: str, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("n").cast("double").alias(alias))

    # Weight days by volume so that spurious days from faulty clocks do not lower the daily mean.
    total_pickups, daily_mean = (
        sum_counts("n", "day").selectExpr("sum(n)", "sum(n * n) / sum(n)").first()
    )
    expected = col("in_cell") * coalesce("in_hour", lit(0)) / total_pickups
    lift = (coalesce("in_slot", lit(0)) + _PRIOR_PICKUPS) / (expected + _PRIOR_PICKUPS)
    (
        _explode_hours(sum_counts("in_cell", "cell_id"))
        .join(sum_counts("in_hour", "hour_of_day"), "hour_of_day", "left")
        .join(sum_counts("in_slot", *SLOT_KEY), SLOT_KEY, "left")
        .select(
            *SLOT_KEY, (expected * lift * daily_mean / total_pickups).alias("predicted")
        )
        .write.parquet(path)
    )


def predict(cells: DataFrame, path: str) -> DataFrame:
    """Return the ``predicted`` pick-ups per cell and hour, using the model saved at ``path``."""
    schema = "cell_id STRING, hour_of_day INT, predicted DOUBLE"
    rates = cells.sparkSession.read.schema(schema).parquet(path)
    return _explode_hours(cells).join(rates, SLOT_KEY, "left").fillna(0.0, "predicted")


def _explode_hours(cells: DataFrame) -> DataFrame:
    return cells.withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
