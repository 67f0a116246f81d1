"""Stateless streaming jobs: the point archive, the trajectory index and the raw copy."""

from pyspark.sql import DataFrame

from cabtrail import schemas
from cabtrail.functions import geohash, text
from cabtrail.functions.geo import CITY_BBOX, STRIP_BBOX
from cabtrail.operators import entries
from cabtrail.sinks import stores
from cabtrail.sinks.dataset import Dataset, KeyedTable
from cabtrail.streaming.base import Batch, PingJob, StreamJob


class PointArchiveStream(PingJob):
    """Upsert every ping into the point archive, keyed by fine cell, time and taxi."""

    name = "point_archive"
    default_box = STRIP_BBOX

    def __init__(
        self, *args, cell_length: int = geohash.FINE_PRECISION, **kwargs
    ) -> None:
        super().__init__(*args, **kwargs)
        self.cell_length = cell_length

    @property
    def table(self) -> KeyedTable:
        return stores.point_archive(self.spark, self.output, self.cell_length)

    def process(self, pings: DataFrame, batch: Batch) -> None:
        table = self.table
        batch.upsert(
            table,
            table.last_arrivals(entries.build_archive_entries(pings, self.cell_length)),
        )
        self.preview(pings)


class TrajectoryIndexStream(PingJob):
    """Fan out the feed to daily trajectories, the cell-minute index and point documents."""

    name = "trajectory_index"
    default_box = CITY_BBOX

    @property
    def table(self) -> KeyedTable:
        return stores.daily(self.spark, self.output)

    @property
    def index(self) -> KeyedTable:
        """The spatiotemporal index of taxi positions by cell and minute."""
        return stores.cell_minute(self.spark, self.output)

    @property
    def documents(self) -> Dataset:
        """The search document dataset, with one document per ping that passes the filters."""
        return stores.documents(self.spark, self.output, "point_documents")

    def outputs(self) -> list[Dataset]:
        return [self.table, self.index, self.documents]

    def process(self, pings: DataFrame, batch: Batch) -> None:
        daily = self.table
        index = self.index
        timezone = self.rules.zone
        batch.upsert(
            daily, daily.last_arrivals(entries.build_daily_entries(pings, timezone))
        )
        batch.upsert(index, index.last_arrivals(entries.simple_points(pings, timezone)))
        batch.append(self.documents, pings.select(*text.document_fields()))


class RawCopyStream(StreamJob):
    """Archive raw messages so that they can be replayed after the broker's retention expires."""

    name = "raw_copy"

    @property
    def table(self) -> Dataset:
        return Dataset(
            self.spark, f"{self.output}/raw_messages", schemas.FEED, sort_by=["seq"]
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed

    def write(self, df: DataFrame, batch: Batch) -> None:
        batch.append(self.table, df)
