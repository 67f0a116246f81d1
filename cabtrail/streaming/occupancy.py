"""Streaming jobs that track each taxi's occupancy: changes, live demand and trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions import clock, geohash, text
from cabtrail.functions.geo import CITY_BBOX
from cabtrail.operators import demand
from cabtrail.operators.occupancy import with_delta
from cabtrail.operators.ordered import max_before, with_running_aggregates
from cabtrail.operators.runs import find_runs
from cabtrail.operators.trips import AFTER_VACANT, IS_TRIP
from cabtrail.operators.winners import get_latest_per_key
from cabtrail.sinks import stores
from cabtrail.sinks.dataset import Dataset, KeyedTable
from cabtrail.streaming.base import (
    Batch,
    PingJob,
    TaxiStateStore,
    prepend_state_rows,
    drop_state_rows,
)

_DELTA_SCHEMA = (
    "seq BIGINT, taxi_id STRING, utc BIGINT, lat DOUBLE, lon DOUBLE, delta BIGINT"
)
_RUN_FIELDS = (
    "first_utc BIGINT, first_lon DOUBLE, first_lat DOUBLE, first_passenger INT, "
    "last_utc BIGINT, last_lon DOUBLE, last_lat DOUBLE, last_passenger INT, n_points BIGINT, "
    "distance_m DOUBLE, before_passenger INT, is_first BOOLEAN, is_last BOOLEAN"
)


def with_stateful_delta(pings: DataFrame, batch: Batch) -> DataFrame:
    """Add ``delta`` to a micro-batch, keeping each taxi's last passenger value as state."""
    state = TaxiStateStore(pings.sparkSession, batch, "passenger INT")
    state.remember(get_latest_per_key(pings, ["taxi_id"]))
    return drop_state_rows(with_delta(prepend_state_rows(pings, state.rows)))


class DeltaStream(PingJob):
    """Write each ping's change in passenger value. There is no watermark or state expiry."""

    name = "occupancy_deltas"
    default_box = CITY_BBOX

    @property
    def table(self) -> Dataset:
        return Dataset(self.spark, f"{self.output}/occupancy_deltas", _DELTA_SCHEMA)

    def process(self, pings: DataFrame, batch: Batch) -> None:
        batch.append(self.table, with_stateful_delta(pings, batch))


class ChangeStream(PingJob):
    """Write pick-up and drop-off events, and publish a search document for each."""

    name = "occupancy_changes"
    default_box = CITY_BBOX

    @property
    def table(self) -> Dataset:
        return Dataset(
            self.spark, f"{self.output}/changes", f"{_DELTA_SCHEMA}, document STRING"
        )

    @property
    def documents(self) -> Dataset:
        """The search document dataset, with one document per occupancy change."""
        return stores.documents(self.spark, self.output, "change_documents")

    def outputs(self) -> list[Dataset]:
        return [self.table, self.documents]

    def process(self, pings: DataFrame, batch: Batch) -> None:
        deltas = with_stateful_delta(
            pings.drop("time_text", "direction", "speed", "cell_id"), batch
        )
        changes = batch.cache(deltas.filter("delta != 0"))
        batch.append(self.table, changes.withColumn("document", text.document()))
        batch.append(self.documents, changes.select(*text.document_fields()))


class SlidingDemandStream(PingJob):
    """Count pick-ups and drop-offs per cell and 30-minute sliding window, including all late data."""

    name = "sliding_demand"
    default_box = CITY_BBOX

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/sliding_demand",
            "cell_id STRING, window_start BIGINT, n_pickups BIGINT, n_dropoffs BIGINT",
            day=clock.day_label("window_start"),
            key=("cell_id", "window_start"),
        )

    def process(self, pings: DataFrame, batch: Batch) -> None:
        table = self.table
        count_cols = ("n_pickups", "n_dropoffs")
        changes = with_stateful_delta(pings, batch).filter("delta != 0")
        new_counts = batch.cache(demand.count_by_sliding_window(changes))
        existing_counts = table.read_days_of(new_counts, before=batch.tag)
        joined_df = new_counts.alias("added").join(
            existing_counts.alias("stored"), list(table.key), "left"
        )
        sum_exprs = [
            f"added.{col} + coalesce(stored.{col}, 0) AS {col}" for col in count_cols
        ]
        batch.update(table, joined_df.selectExpr(*table.key, *sum_exprs))


class TripStream(PingJob):
    """Write each trip when its drop-off arrives. Out-of-order pings are ignored."""

    name = "trips"
    default_box = CITY_BBOX

    @property
    def table(self) -> Dataset:
        return Dataset(
            self.spark,
            f"{self.output}/trips",
            "taxi_id STRING, pickup_utc BIGINT, dropoff_utc BIGINT, pickup_cell STRING, "
            "dropoff_cell STRING, n_points BIGINT, distance_m DOUBLE",
        )

    def process(self, pings: DataFrame, batch: Batch) -> None:
        state = TaxiStateStore(self.spark, batch, _RUN_FIELDS)
        pings_with_state = prepend_state_rows(
            pings, state.rows.selectExpr("taxi_id", "last_utc AS utc")
        )
        in_order_pings = drop_state_rows(
            with_running_aggregates(
                pings_with_state, ["taxi_id"], ["seq"], newest=max_before("utc")
            )
        ).filter("newest IS NULL OR utc > newest")
        runs = find_runs(
            in_order_pings,
            ["taxi_id"],
            breaks=AFTER_VACANT,
            keep=f"is_last OR ({IS_TRIP})",
            carry=["passenger"],
            earlier_runs=state.rows.filter("last_passenger > 0"),
        ).transform(batch.cache)
        state.remember(runs.filter("is_last"))
        trips = runs.filter(IS_TRIP).withColumns(
            {
                "pickup_utc": F.col("first_utc"),
                "dropoff_utc": F.col("last_utc"),
                "pickup_cell": geohash.cell(
                    geohash.FINE_PRECISION, "first_lon", "first_lat"
                ),
                "dropoff_cell": geohash.cell(
                    geohash.FINE_PRECISION, "last_lon", "last_lat"
                ),
            }
        )
        batch.append(self.table, trips)
