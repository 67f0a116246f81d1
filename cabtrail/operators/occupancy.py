"""Detect pick-ups and drop-offs from changes in a taxi's passenger value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from cabtrail.operators.ordered import with_running_aggregates, previous

ARRIVAL_ORDER = ("seq",)
TIME_ORDER = ("utc", "seq")


def with_delta(pings: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Add ``delta``, the change in ``passenger`` from the taxi's previous ping by ``order_by``.

    The initial value is 0, so a taxi whose first ping is occupied counts as a pick-up. Pings with
    a null passenger value are dropped.
    """
    non_null = pings.filter("passenger IS NOT NULL")
    lagged = with_running_aggregates(
        non_null, ["taxi_id"], order_by, earlier=previous("passenger")
    )
    delta = expr("CAST(passenger AS BIGINT) - coalesce(earlier, 0)")
    return lagged.withColumn("delta", delta).drop("earlier")


def get_occupancy_changes(
    pings: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the pings with a non-zero ``delta``."""
    return with_delta(pings, order_by).filter("delta != 0")


def get_pickups(pings: DataFrame) -> DataFrame:
    """Return the pings where the passenger value increased, based on arrival order."""
    return with_delta(pings).filter("delta > 0")


def find_delta_mismatches(pings: DataFrame) -> DataFrame:
    """Find the pings whose delta differs between arrival order and event-time order."""
    join_keys = ["seq", "taxi_id", "utc"]
    by_arrival = get_occupancy_changes(pings, ARRIVAL_ORDER).selectExpr(
        *join_keys, "delta AS arrival_delta"
    )
    by_time = get_occupancy_changes(pings, TIME_ORDER).selectExpr(
        *join_keys, "delta AS time_delta"
    )
    mismatch_type = (
        when(col("time_delta") == 0, "invented")
        .when(col("arrival_delta") == 0, "hidden")
        .otherwise("altered")
    )
    return (
        by_arrival.join(by_time, join_keys, "full")
        .fillna(0, ["arrival_delta", "time_delta"])
        .filter("arrival_delta != time_delta")
        .withColumn("verdict", mismatch_type)
    )
