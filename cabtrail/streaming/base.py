"""Shared infrastructure for streaming jobs: checkpointing, quarantine, previews and durable state.

Most jobs depend on per-taxi arrival order. ``applyInPandasWithState`` would send all pings with a
shared ID to one Python worker, so these jobs instead store one state row per taxi in a table,
prepend it to each micro-batch, and reuse the batch operators. Every write carries the micro-batch's
tag and state is read from the snapshot before that tag, so retries are idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from cabtrail.files import glob_descending
from cabtrail.functions.geo import BoundingBox
from cabtrail.operators.parsing import (
    FeedConfig,
    get_invalid_lines,
    drop_valid_line_text,
)
from cabtrail.parallel import side_by_side
from cabtrail.scratch import short_lived
from cabtrail.sinks import stores
from cabtrail.sinks.dataset import Dataset, KeyedTable

TRIGGER_INTERVAL = "10 seconds"
MAX_STATE_FOLDERS = 15
_BEFORE_ALL = -(2**63)
_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass
class Batch:
    """Context for one micro-batch. Writes run concurrently, and the batch waits for all of them."""

    tag: str
    progress_folder: str
    starts_over: bool
    start: Callable[..., None]
    clean_up: ExitStack

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the batch ends. Lineage is kept to recompute lost partitions."""
        self.clean_up.callback(df.unpersist)
        return df.persist()

    def append(self, dataset: Dataset, df: DataFrame) -> None:
        """Append idempotently. The first batch after a reset overwrites the dataset instead."""
        self.start(dataset.write_batch, df, self.tag, self.starts_over)

    def replace(self, dataset: Dataset, df: DataFrame) -> None:
        """Overwrite the dataset idempotently."""
        self.start(dataset.write_batch, df, self.tag, True)

    def upsert(self, table: KeyedTable, df: DataFrame) -> None:
        """Upsert idempotently into a table that grows over time."""
        self.start(table.write_batch, df, self.tag)

    def update(self, table: KeyedTable, df: DataFrame) -> None:
        """Upsert idempotently into a table with one row per taxi, compacting it periodically."""
        if len(table.folders(before=self.tag)) < MAX_STATE_FOLDERS:
            self.upsert(table, df)
            return
        df = self.cache(df)
        unchanged_df = table.read(before=self.tag).join(
            df, list(table.key), "left_anti"
        )
        self.replace(
            table,
            unchanged_df.unionByName(df.select(unchanged_df.columns)).hint("rebalance"),
        )


class StreamJob(ABC):
    """A streaming query from the feed to tables under ``output``, checkpointed under ``state``."""

    name: str
    default_box: BoundingBox | None = None

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        rules: FeedConfig | None = None,
        preview_rows: int = 5,
    ) -> None:
        self.spark = spark
        self.output = output
        self.state = state
        self.rules = rules or FeedConfig(self.default_box)
        self.preview_rows = preview_rows

    @property
    @abstractmethod
    def table(self) -> Dataset:
        """The job's main output."""

    @property
    def quarantine(self) -> Dataset:
        """The dataset of lines that this job failed to parse."""
        return stores.quarantine(self.spark, self.output, self.name)

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write(self, df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch of the output of ``transform``."""

    def outputs(self) -> list[Dataset]:
        """Return the outputs that, when reset, make the job reprocess the feed."""
        return [self.table]

    def reset(self) -> None:
        """Truncate the outputs so that the next run reads the feed from its earliest message."""
        for table in self.outputs():
            table.reset()

    def start(self, feed: DataFrame, once: bool = False) -> StreamingQuery:
        """Start or resume the job. With ``once``, stop after processing all available data."""
        generation = "generation-" + "-".join(
            str(table.generation()) for table in self.outputs()
        )
        state_dir = f"{self.state}/{self.name}/{generation}"
        generation_dirs = glob_descending(
            self.spark, f"{self.state}/{self.name}/generation-*"
        )
        was_reset = any(not path.endswith(f"/{generation}") for path in generation_dirs)

        def write_batch(df: DataFrame, batch_id: int) -> None:
            # This is the query's cloned session. Without this setting, a cached result would
            # keep all its shuffle partitions and write one small file for each.
            df.sparkSession.conf.set(_COALESCE_CACHED, "true")
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            tag = f"{query_id}-{batch_id}"
            overwrite = was_reset and batch_id == 0
            with short_lived(), ExitStack() as cleanup, side_by_side(
                self.spark
            ) as submit:
                self.write(df, Batch(tag, state_dir, overwrite, submit, cleanup))

        trigger = (
            {"availableNow": True} if once else {"processingTime": TRIGGER_INTERVAL}
        )
        return (
            self.transform(feed)
            .writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed: DataFrame) -> StreamingQuery:
        """Process all available data, then stop."""
        query = self.start(feed, once=True)
        query.awaitTermination()
        return query

    def preview(self, df: DataFrame) -> None:
        """Print up to ``preview_rows`` rows."""
        if self.preview_rows:
            df.show(self.preview_rows, truncate=40)


class PingJob(StreamJob):
    """A job that quarantines each micro-batch's invalid lines and processes its pings."""

    @abstractmethod
    def process(self, pings: DataFrame, batch: Batch) -> None:
        """Process one micro-batch of pings and write the results."""

    def select(self, parsed_df: DataFrame) -> DataFrame:
        """Select the pings to pass to ``process``."""
        return self.rules.kept(parsed_df)

    def transform(self, feed: DataFrame) -> DataFrame:
        return drop_valid_line_text(self.rules.parse(feed))

    def write(self, df: DataFrame, batch: Batch) -> None:
        parsed_df = batch.cache(df)
        batch.append(self.quarantine, get_invalid_lines(parsed_df))
        self.process(self.select(parsed_df).drop("line"), batch)


class TaxiStateStore:
    """Store one state row per taxi across micro-batches."""

    def __init__(self, spark: SparkSession, batch: Batch, fields: str) -> None:
        self._batch = batch
        self._table = KeyedTable(
            spark,
            f"{batch.progress_folder}/taxis",
            f"taxi_id STRING, {fields}",
            key=["taxi_id"],
        )
        self.rows = self._table.read(before=batch.tag)

    def remember(self, df: DataFrame) -> None:
        """Upsert the state of the taxis in ``df`` for subsequent micro-batches."""
        self._batch.update(self._table, df)


def prepend_state_rows(pings: DataFrame, state_df: DataFrame) -> DataFrame:
    """Union the pings with state rows, giving the state rows a sentinel ``seq`` that sorts first."""
    state_pings = state_df.withColumn("seq", lit(_BEFORE_ALL))
    return pings.unionByName(state_pings, allowMissingColumns=True)


def drop_state_rows(pings: DataFrame) -> DataFrame:
    """Remove the rows added by ``prepend_state_rows``."""
    return pings.where(col("seq") != _BEFORE_ALL)
