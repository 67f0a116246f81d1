"""Build trajectory segments from the ping stream."""

import logging
from dataclasses import replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, isnotnull, least, lit, when

from cabtrail.functions import clock
from cabtrail.functions.geo import STRIP_BBOX
from cabtrail.operators.ordered import max_before, with_running_aggregates
from cabtrail.operators.segments import SegmentShape, build_segments
from cabtrail.schemas import PING_COLUMNS, PINGS
from cabtrail.sinks import stores
from cabtrail.sinks.dataset import Dataset, KeyedTable
from cabtrail.streaming.base import Batch, PingJob, StreamJob

TOLERATED_DISORDER_S = 120
IDLE_BATCHES = 6

# One row per partition: the global watermark, the partition's max event time and its idle batch count.
_FRONTS = "utc BIGINT, partition INT, newest BIGINT, silence INT"

_log = logging.getLogger(__name__)


class WindowJob(StreamJob):
    """Base class for jobs that close event-time windows and store late pings separately."""

    default_box = STRIP_BBOX
    late_folder: str

    def __init__(
        self,
        *args,
        shape: SegmentShape = SegmentShape(),
        delay_s: int = TOLERATED_DISORDER_S,
        **kwargs,
    ) -> None:
        super().__init__(*args, **kwargs)
        self.shape = shape
        self.delay_ms = delay_s * clock.SECOND_MS

    @property
    def late_pings(self) -> Dataset:
        """The pings that arrived after their window had closed."""
        return Dataset(self.spark, f"{self.output}/{self.late_folder}", PINGS)

    def is_closed_at(self, front: Column) -> Column:
        """Return whether a ping's window is closed at watermark ``front`` (false if it is null)."""
        window_end = clock.window_start(self.shape.window_ms) + self.shape.window_ms
        return (front >= window_end + self.delay_ms).eqNullSafe(True)

    def set_aside(self, late_df: DataFrame, batch: Batch) -> None:
        """Store the late pings of a micro-batch and log their count."""

        def log_late_count() -> None:
            if n_late := late_df.count():
                _log.warning(
                    "Dropped %d pings as late; see %s", n_late, self.late_pings.path
                )

        batch.append(self.late_pings, late_df)
        batch.start(log_late_count)


class SegmentStream(WindowJob, PingJob):
    """Upsert each window's segments once event time is ``delay_s`` past the window's end.

    Spark's watermark advances between micro-batches, so the rows it drops depend on batch
    boundaries. This job advances its own watermark (``front``) with every valid ping, in the area
    or not, so the same ordered stream always produces the same segments. Pings in open windows are
    buffered in a table, so memory does not limit window length. Late pings are stored for backfill.

    A stream with a ``partition`` column is ordered only within each partition. Each one then has
    its own watermark, and the minimum closes windows. A partition that has been idle for
    ``IDLE_BATCHES`` micro-batches is excluded from that minimum until it receives data again.
    """

    name = "segments"
    late_folder = "late_pings"

    @property
    def table(self) -> KeyedTable:
        return stores.segments(self.spark, self.output)

    def select(self, parsed_df: DataFrame) -> DataFrame:
        pings = replace(self.rules, box=None).kept(parsed_df)
        return (
            pings
            if "partition" in pings.columns
            else pings.withColumn("partition", lit(0))
        )

    def process(self, pings: DataFrame, batch: Batch) -> None:
        old_watermark, new_watermark = self._advance_front(pings, batch)
        row_watermark = when(isnotnull("front"), least("front", lit(new_watermark)))
        is_late = self.is_closed_at(greatest(row_watermark, lit(old_watermark)))
        flagged_df = batch.cache(
            with_running_aggregates(
                pings, ["partition"], ["seq"], front=max_before("utc")
            )
            .filter(self.rules.in_area())
            .select("seq", *PING_COLUMNS, is_late.alias("is_late"))
        )
        self.set_aside(flagged_df.filter("is_late"), batch)
        on_time_df = flagged_df.filter("NOT is_late").drop("is_late")

        window_buffer = Dataset(
            self.spark, f"{batch.progress_folder}/open_windows", PINGS
        )
        open_window_start = self._first_open_window(new_watermark)
        if open_window_start == self._first_open_window(old_watermark):
            batch.append(window_buffer, on_time_df)
            return
        pending_df = on_time_df.unionByName(window_buffer.read(before=batch.tag))
        is_open = col("utc") >= open_window_start
        batch.replace(window_buffer, pending_df.filter(is_open))
        segments_df = batch.cache(
            build_segments(pending_df.filter(~is_open), self.shape, self.rules.zone)
        )
        batch.upsert(self.table, segments_df)
        self.preview(segments_df)

    def _advance_front(
        self, pings: DataFrame, batch: Batch
    ) -> tuple[int | None, int | None]:
        """Update the global watermark and return its values before and after this micro-batch."""
        watermark_store = Dataset(self.spark, f"{batch.progress_folder}/front", _FRONTS)
        state = (
            watermark_store.read(before=batch.tag)
            .selectExpr("utc", "partition", "newest", "silence + 1 AS silence")
            .union(pings.selectExpr("NULL", "partition", "utc", "0"))
            .groupBy("partition")
            .agg(
                *map(
                    expr, ["max(utc) utc", "max(newest) newest", "min(silence) silence"]
                )
            )
            .toArrow()
        )
        old_watermark = pc.max(state["utc"]).as_py()
        min_active_watermark = pc.min(
            state["newest"].filter(pc.less(state["silence"], IDLE_BATCHES))
        ).as_py()
        new_watermark = max(
            (ts for ts in (old_watermark, min_active_watermark) if ts is not None),
            default=None,
        )
        state_df = self.spark.createDataFrame(state).withColumn(
            "utc", lit(new_watermark).cast("bigint")
        )
        batch.replace(watermark_store, state_df.coalesce(1))
        return old_watermark, new_watermark

    def _first_open_window(self, front: int | None) -> int | None:
        if front is None:
            return None
        return (front - self.delay_ms) // self.shape.window_ms * self.shape.window_ms
