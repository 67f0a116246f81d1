"""Streaming jobs that maintain one row per key: the latest record, the first record, or a count."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    expr,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)

from cabtrail.functions import clock, geohash
from cabtrail.functions.geo import CITY_BBOX
from cabtrail.operators.entries import first_per_cell_and_window
from cabtrail.operators.joins import broadcast_if_small
from cabtrail.operators.parsing import (
    get_invalid_lines,
    get_valid_pings,
    drop_valid_line_text,
)
from cabtrail.operators.winners import first_per_key
from cabtrail.schemas import SIMPLE_POINT_FIELDS
from cabtrail.scratch import stage
from cabtrail.sinks.dataset import Dataset, KeyedTable
from cabtrail.streaming.base import Batch, PingJob
from cabtrail.streaming.segments import WindowJob

_READINGS = ("lon", "lat", "speed", "passenger")
_READING_FIELDS = "lon DOUBLE, lat DOUBLE, speed DOUBLE, passenger INT"


class LatestPositionStream(PingJob):
    """Maintain each taxi's latest position. A late ping never overwrites a newer one."""

    name = "latest_positions"
    default_box = CITY_BBOX

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/latest_positions",
            f"taxi_id STRING, seq BIGINT, utc BIGINT, {_READING_FIELDS}, cell_id STRING, "
            "n_pings BIGINT",
            key=["taxi_id"],
        )

    def process(self, pings: DataFrame, batch: Batch) -> None:
        existing_df = self.table.read(before=batch.tag)
        latest_ping = F.max(struct("utc", "seq", *_READINGS)).alias("newest")
        updates_df = (
            pings.unionByName(existing_df, allowMissingColumns=True)
            .groupBy("taxi_id")
            .agg(
                latest_ping,
                expr("count_if(n_pings IS NULL) n_new"),
                expr("max(n_pings) n_old"),
            )
            .filter("n_new > 0")
            .selectExpr("taxi_id", "newest.*", "n_new + coalesce(n_old, 0) AS n_pings")
        )
        batch.update(
            self.table,
            updates_df.withColumn("cell_id", geohash.cell(geohash.FINE_PRECISION)),
        )


class FirstArrivalJob(PingJob):
    """Base class for jobs that deduplicate by ``key``, keeping the first row to arrive.

    The output table is the only state, so keys never expire. Each micro-batch reads existing keys
    only from the day partitions it touches, and shuffles only those that also appear in the batch.
    """

    key: tuple[str, ...]

    @abstractmethod
    def firsts(self, pings: DataFrame) -> DataFrame:
        """Return the first row for each key within one micro-batch."""

    def process(self, pings: DataFrame, batch: Batch) -> None:
        table = self.table
        key_cols = list(self.key)
        deduped_df = stage(self.firsts(pings))
        existing_keys = table.read_days_of(deduped_df, before=batch.tag).select(
            key_cols
        )
        duplicate_keys = existing_keys.join(
            broadcast_if_small(deduped_df.select(key_cols)), key_cols, "left_semi"
        )
        batch.append(table, deduped_df.join(duplicate_keys, key_cols, "left_anti"))


class FirstMessageStream(FirstArrivalJob):
    """Keep the first message for each taxi and timestamp, however late duplicates arrive."""

    name = "first_messages"
    key = ("taxi_id", "utc")

    @property
    def table(self) -> Dataset:
        return Dataset(
            self.spark,
            f"{self.output}/first_messages",
            f"taxi_id STRING, utc BIGINT, seq BIGINT, {_READING_FIELDS}",
            day=clock.day_label(),
            sort_by=self.key,
        )

    def firsts(self, pings: DataFrame) -> DataFrame:
        return first_per_key(pings.select(*self.key, "seq", *_READINGS), self.key)


class FirstPointStream(FirstArrivalJob):
    """Downsample the feed to the first point that arrives for each coarse cell and minute."""

    name = "first_points"
    default_box = CITY_BBOX
    key = ("row_key",)

    @property
    def table(self) -> Dataset:
        return Dataset(
            self.spark,
            f"{self.output}/first_points",
            f"row_key STRING, seq BIGINT, {SIMPLE_POINT_FIELDS}",
            day=clock.day_label(zone=self.rules.zone),
            sort_by=self.key,
        )

    def firsts(self, pings: DataFrame) -> DataFrame:
        return first_per_cell_and_window(pings, zone=self.rules.zone)


class WindowCountStream(WindowJob):
    """Count pings per window, cell and taxi, and write the counts when the watermark passes them.

    This is a lightweight way to monitor segments. Unlike the segment stream, it uses Spark's
    watermark, so lateness depends on micro-batch boundaries. Late pings go to a separate output.
    """

    name = "window_counts"
    late_folder = "uncounted_pings"

    @property
    def table(self) -> Dataset:
        return Dataset(
            self.spark,
            f"{self.output}/window_counts",
            "code STRING, taxi_id STRING, window_start BIGINT, n_points BIGINT, first_utc BIGINT, "
            "last_utc BIGINT",
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        """Return the counts for closed windows, unioned with the parsed lines."""
        parsed_df = drop_valid_line_text(self.rules.parse(feed))
        # observe() also prevents the area filter from being pushed below the watermark, so pings
        # outside the area still advance it.
        pings = (
            get_valid_pings(parsed_df, self.rules.strict)
            .withColumn("event_time", timestamp_millis("utc"))
            .withWatermark("event_time", f"{self.delay_ms} milliseconds")
            .observe("feed", count("*").alias("n_valid"))
            .filter(self.rules.in_area())
        )
        window = F.window("event_time", f"{self.shape.window_ms} milliseconds")
        window_label = clock.format_timestamp("window_start", self.rules.zone)
        return (
            pings.groupBy(
                window, geohash.cell(self.shape.cell_length).alias("cell"), "taxi_id"
            )
            .agg(
                count("*").alias("n_points"),
                F.min("utc").alias("first_utc"),
                F.max("utc").alias("last_utc"),
            )
            .withColumn("window_start", unix_millis("window.start"))
            .withColumn("code", concat(window_label, "cell"))
            .drop("window")
            .unionByName(parsed_df, allowMissingColumns=True)
        )

    def write(self, df: DataFrame, batch: Batch) -> None:
        # The state store commits only if the micro-batch is fully materialized, even on a retry.
        df = stage(df)
        pings = df.filter("code IS NULL AND error IS NULL")
        batch.append(self.table, df.filter("code IS NOT NULL"))
        batch.append(self.quarantine, get_invalid_lines(df))
        # Spark drops late rows using the previous batch's watermark, derived from batches before it.
        watermark_state = Dataset(
            self.spark, f"{batch.progress_folder}/fronts", "older BIGINT, newer BIGINT"
        )
        prev_max_utc, max_utc = watermark_state.read(before=batch.tag).first() or (
            self.delay_ms,
            self.delay_ms,
        )
        self.set_aside(
            pings.filter(self.rules.in_area() & self.is_closed_at(lit(prev_max_utc))),
            batch,
        )
        next_state_df = pings.selectExpr(
            f"{max_utc}L AS older", f"greatest(max(utc), {max_utc}L) AS newer"
        )
        batch.replace(watermark_state, next_state_df)
