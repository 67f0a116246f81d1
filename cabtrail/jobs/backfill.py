"""Idempotent batch backfills from the feed into the keyed stores. No data is dropped as late."""

from pyspark.sql import DataFrame

from cabtrail.functions import geohash, text
from cabtrail.functions.geo import CITY_BBOX, STRIP_BBOX
from cabtrail.jobs.ingest import accepted
from cabtrail.operators import entries, occupancy, segments
from cabtrail.operators.parsing import FeedConfig
from cabtrail.operators.segments import SegmentShape
from cabtrail.scratch import stage
from cabtrail.sinks import stores
from cabtrail.sinks.dataset import Dataset, KeyedTable


def backfill_archive(
    messages: DataFrame,
    output: str,
    rules: FeedConfig = FeedConfig(STRIP_BBOX),
    cell_length: int = geohash.FINE_PRECISION,
) -> KeyedTable:
    """Upsert the messages into the point archive."""
    table = stores.point_archive(messages.sparkSession, output, cell_length)
    with accepted(messages, output, "backfill_archive", rules) as pings:
        table.upsert(
            table.last_arrivals(entries.build_archive_entries(pings, cell_length))
        )
    return table


def backfill_segments(
    messages: DataFrame,
    output: str,
    rules: FeedConfig = FeedConfig(STRIP_BBOX),
    shape: SegmentShape = SegmentShape(),
) -> KeyedTable:
    """Upsert segments built from the messages, overwriting each key's entire point list."""
    table = stores.segments(messages.sparkSession, output)
    with accepted(messages, output, "backfill_segments", rules) as pings:
        table.upsert(
            segments.build_segments(stage(pings.drop("line")), shape, rules.zone)
        )
    return table


def repair_segments(
    messages: DataFrame,
    output: str,
    rules: FeedConfig = FeedConfig(STRIP_BBOX),
    shape: SegmentShape = SegmentShape(),
) -> DataFrame:
    """Merge the messages into the stored segments point by point and return the merged points."""
    with accepted(messages, output, "repair_segments", rules) as pings:
        return merge_into_segments(stage(pings.drop("line")), output, rules, shape)


def merge_into_segments(
    pings: DataFrame,
    output: str,
    rules: FeedConfig = FeedConfig(STRIP_BBOX),
    shape: SegmentShape = SegmentShape(),
) -> DataFrame:
    """Merge typed pings, such as late data dropped by a stream, into the stored segments."""
    table = stores.segments(pings.sparkSession, output)
    in_area_df = pings.filter(rules.in_area())
    stored_df = table.read_days_of(
        segments.key_points_by_segment(in_area_df, shape, rules.zone)
    )
    merged_df = stage(segments.merge_points(stored_df, in_area_df, shape, rules.zone))
    table.upsert(segments.paginate(merged_df))
    return merged_df


def backfill_cell_minute(
    messages: DataFrame, output: str, rules: FeedConfig = FeedConfig(CITY_BBOX)
) -> KeyedTable:
    """Upsert the messages into the cell-minute spatiotemporal index."""
    table = stores.cell_minute(messages.sparkSession, output)
    with accepted(messages, output, "backfill_cell_minute", rules) as pings:
        table.upsert(table.last_arrivals(entries.simple_points(pings, rules.zone)))
    return table


def backfill_changes(
    lines: DataFrame, output: str, rules: FeedConfig = FeedConfig(CITY_BBOX)
) -> DataFrame:
    """Detect pick-ups and drop-offs in unordered lines and write their search documents.

    Each taxi's pings are ordered by event time and then by raw line, so the result does not depend
    on how the lines are split across files.
    """
    spark = lines.sparkSession
    with accepted(lines, output, "backfill_changes", rules) as pings:
        # Duplicate lines don't affect the result, and have no distinct key to split across tasks.
        deduped_df = stage(
            pings.select("line", "taxi_id", "utc", "lat", "lon", "passenger").distinct()
        )
    table = Dataset(
        spark,
        f"{output}/line_changes",
        "line STRING, taxi_id STRING, utc BIGINT, lat DOUBLE, lon DOUBLE, delta BIGINT",
    )
    table.replace(occupancy.get_occupancy_changes(deduped_df, ["utc", "line"]))
    documents = stores.documents(spark, output, "line_change_documents")
    documents.replace(table.read().select(*text.document_fields()))
    return table.read()
