"""Streaming jobs that track each taxi's location and activity: zone crossings and shifts."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
)

from cabtrail.functions import clock
from cabtrail.functions.geo import CITY_BBOX
from cabtrail.operators.ordered import with_running_aggregates, previous
from cabtrail.operators.winners import get_latest_per_key
from cabtrail.operators.zones import with_zone_ids, build_zone_index
from cabtrail.sinks.dataset import Dataset, KeyedTable
from cabtrail.streaming.base import (
    Batch,
    PingJob,
    TaxiStateStore,
    prepend_state_rows,
    drop_state_rows,
)


class ZoneCrossingStream(PingJob):
    """Write an event whenever a taxi enters or exits one of the ``zones``."""

    name = "zone_crossings"
    default_box = CITY_BBOX

    def __init__(self, *args, zones: DataFrame, **kwargs) -> None:
        super().__init__(*args, **kwargs)
        if self.rules.box is None:
            raise ValueError("Zones are indexed within a box, so this job needs one")
        self.index = build_zone_index(zones, self.rules.box)

    @property
    def table(self) -> Dataset:
        return Dataset(
            self.spark,
            f"{self.output}/zone_crossings",
            "seq BIGINT, zone_id BIGINT, taxi_id STRING, utc BIGINT, crossing STRING",
        )

    def process(self, pings: DataFrame, batch: Batch) -> None:
        state = TaxiStateStore(self.spark, batch, "zone_ids ARRAY<BIGINT>")
        pings_with_zones = batch.cache(
            with_zone_ids(pings, self.index).select("seq", "taxi_id", "utc", "zone_ids")
        )
        state.remember(get_latest_per_key(pings_with_zones, ["taxi_id"]))
        pings_with_state = prepend_state_rows(pings_with_zones, state.rows)
        lagged_df = with_running_aggregates(
            pings_with_state, ["taxi_id"], ["seq"], earlier=previous("zone_ids")
        )
        crossings = drop_state_rows(lagged_df).selectExpr(
            "*",
            """stack(2, 'enter', array_except(zone_ids, coalesce(earlier, array())),
                        'exit', array_except(earlier, zone_ids)) AS (crossing, crossed)""",
        )
        batch.append(self.table, crossings.withColumn("zone_id", explode("crossed")))


class ShiftStream(PingJob):
    """Sessionize each taxi's pings into shifts, using a 30-minute inactivity gap.

    A ping can arrive arbitrarily late and extend a shift or merge two. A session window could only
    support that by re-emitting the whole table on every micro-batch.

    Shifts are partitioned by start day, and a micro-batch reads only the days around its pings.
    The few shifts longer than a day are also stored in a separate table to look up their starts.
    """

    name = "shifts"
    break_ms = clock.HALF_HOUR_MS

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/shifts",
            "taxi_id STRING, start_utc BIGINT, end_utc BIGINT, n_pings BIGINT, n_occupied BIGINT",
            day=clock.day_label("start_utc"),
            key=("taxi_id", "start_utc"),
        )

    def process(self, pings: DataFrame, batch: Batch) -> None:
        # A window the size of the inactivity gap cannot contain a break, so pre-aggregate its pings.
        # This leaves even the most skewed ID with only a few dozen rows per day to sort.
        new_intervals = pings.groupBy(
            "taxi_id", clock.window_start(self.break_ms).alias("window")
        ).agg(
            F.min("utc").alias("start_utc"),
            F.max("utc").alias("end_utc"),
            count("*").alias("n_pings"),
            expr("count_if(passenger > 0) AS n_occupied"),
        )
        new_intervals = batch.cache(new_intervals)
        table = self.table
        long_shifts = replace(
            table, path=f"{batch.progress_folder}/long_shifts", day=None
        )
        candidate_starts = self._possible_starts(
            new_intervals, long_shifts.read(before=batch.tag)
        )
        earliest_starts = new_intervals.groupBy("taxi_id").agg(
            F.min("start_utc").alias("earliest")
        )
        candidate_shifts = (
            table.read_days_of(candidate_starts, before=batch.tag)
            .join(earliest_starts, "taxi_id")
            .filter(f"earliest - end_utc < {self.break_ms}")
            .withColumn("stored_start", col("start_utc"))
        )
        taxi_window = Window.partitionBy("taxi_id").orderBy("start_utc")
        prev_max_end = F.max("end_utc").over(
            taxi_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        updates_df = (
            new_intervals.unionByName(candidate_shifts, allowMissingColumns=True)
            .withColumn("after_break", col("start_utc") - prev_max_end >= self.break_ms)
            .withColumn("shift", count_if("after_break").over(taxi_window))
            .groupBy("taxi_id", "shift")
            .agg(
                F.min("start_utc").alias("new_start"),
                F.max("end_utc").alias("end_utc"),
                F.sum("n_pings").alias("n_pings"),
                F.sum("n_occupied").alias("n_occupied"),
                collect_list("stored_start").alias("old_starts"),
                count("window").alias("n_fresh"),
            )
            .filter("n_fresh > 0")
            .withColumn(
                "start_utc", explode(array_union("old_starts", array("new_start")))
            )
            .withColumn("deleted", expr("start_utc != new_start"))
            .transform(batch.cache)
        )
        batch.upsert(table, updates_df)
        batch.upsert(
            long_shifts, updates_df.filter(f"end_utc - new_start > {clock.DAY_MS}")
        )

    def _possible_starts(
        self, new_intervals: DataFrame, long_shifts: DataFrame
    ) -> DataFrame:
        """Return timestamps covering the start days of shifts that new intervals may merge with."""
        bounds = new_intervals.selectExpr(
            "taxi_id",
            f"start_utc - {self.break_ms} AS low",
            f"end_utc + {self.break_ms} AS high",
        )
        matched_long_shifts = long_shifts.join(bounds, "taxi_id").filter(
            "start_utc < high AND end_utc > low"
        )
        short_shift_starts = bounds.selectExpr(
            f"explode(array(low - {clock.DAY_MS}, low, high))"
        )
        return matched_long_shifts.select("start_utc").union(short_shift_starts)
