"""Query plans for loading, repairing, migrating and rebuilding the keyed stores."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail.functions.geo import STRIP_BBOX
from cabtrail.jobs import backfill, maintenance, migration, trajectories
from cabtrail.operators.segments import (
    build_segments,
    flatten_segment_points,
    get_segment_extents,
    get_segment_timelines,
    stitch_trajectories,
)
from cabtrail.parallel import side_by_side
from cabtrail.plans.inputs import load_feed_pings
from cabtrail.scratch import create_scratch_dir, stage
from cabtrail.sources.tables import read_messages, read_table


def point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the point archive from the full feed."""
    table = backfill.backfill_archive(
        read_messages(spark, data_dir), create_scratch_dir(spark)
    )
    return table.read().drop("day")


def point_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into an existing archive and return the merge action for each key."""
    output_dir = create_scratch_dir(spark)
    migration.import_archive(read_table(spark, data_dir, "archived_points"), output_dir)
    table = backfill.backfill_archive(read_messages(spark, data_dir), output_dir)
    return table.read_with_action().select("row_key", "qualifier", "payload", "action")


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the pings in ``STRIP_BBOX`` by arrival order per taxi, cell and 30-minute window."""
    return flatten_segment_points(
        build_segments(stage(load_feed_pings(spark, data_dir, STRIP_BBOX)))
    )


def segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment table and return each segment's point count and first and last time."""
    table = backfill.backfill_segments(
        read_messages(spark, data_dir), create_scratch_dir(spark)
    )
    return get_segment_extents(table.read())


def segments_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the segment table from the full feed in batch, so late pings are not dropped."""
    table = backfill.backfill_segments(
        read_messages(spark, data_dir), create_scratch_dir(spark)
    )
    return get_segment_timelines(table.read())


def segments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new segments into the existing table, replacing the entire point array on a match."""
    output_dir = create_scratch_dir(spark)
    migration.import_segments(
        read_table(spark, data_dir, "stored_segments"), output_dir
    )
    table = backfill.backfill_segments(read_messages(spark, data_dir), output_dir)
    return get_segment_extents(table.read_with_action(), "action")


def segments_merge_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stored segments by merging individual replayed pings into their point arrays."""
    output_dir = create_scratch_dir(spark)
    migration.import_segments(
        read_table(spark, data_dir, "stored_segments"), output_dir
    )
    merged_df = backfill.repair_segments(read_messages(spark, data_dir), output_dir)
    point_cols = "point.lon", "point.lat", "point.speed"
    return merged_df.selectExpr(
        "code", "taxi_id", "utc", "int(pos) AS pos", *point_cols, "origin"
    )


def segments_to_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct time-ordered daily trajectories from stored segments."""
    return stitch_trajectories(read_table(spark, data_dir, "stored_segments"))


def cell_minute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cell-minute index of taxi positions from the full feed."""
    table = backfill.backfill_cell_minute(
        read_messages(spark, data_dir), create_scratch_dir(spark)
    )
    return table.read().drop("day")


def daily_trajectory_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical pings as one trajectory per taxi and day, and return a summary of each."""
    return trajectories.store_history(
        read_table(spark, data_dir, "pings"), create_scratch_dir(spark)
    )


def trajectory_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed incrementally by day, merging late pings and corrections into existing days."""
    return trajectories.load_days(
        read_table(spark, data_dir, "ping_messages"), create_scratch_dir(spark)
    )


def archive_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy archive payloads into a typed table, validating each against its key."""
    archive_df = read_table(spark, data_dir, "archived_points")
    return migration.migrate_archive(archive_df, create_scratch_dir(spark))


def index_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the legacy index's binary values, recovering entries overwritten by other taxis."""
    return migration.migrate_index(
        read_table(spark, data_dir, "index_cells"), create_scratch_dir(spark)
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the three exported stores and report row counts before and after compaction."""
    exports = {
        store: read_table(spark, data_dir, store) for store in migration.EXPORTED_STORES
    }
    return migration.compact_exports(exports, create_scratch_dir(spark))


def reset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a populated point archive and backfill it, so only the feed's entries remain."""
    output_dir = create_scratch_dir(spark)
    migration.import_archive(read_table(spark, data_dir, "archived_points"), output_dir)
    maintenance.reset_stores(spark, output_dir, ["point_archive"])
    return (
        backfill.backfill_archive(read_messages(spark, data_dir), output_dir)
        .read()
        .drop("day")
    )


def reset_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or reset the four stores, rebuild from the feed, and return entry counts per step."""
    output_dir = create_scratch_dir(spark)
    with side_by_side(spark) as submit:
        submit(
            migration.import_archive,
            read_table(spark, data_dir, "archived_points"),
            output_dir,
        )
        submit(
            migration.import_segments,
            read_table(spark, data_dir, "stored_segments"),
            output_dir,
        )
        submit(
            migration.import_index,
            read_table(spark, data_dir, "index_cells"),
            output_dir,
        )
    return maintenance.rebuild_stores(read_messages(spark, data_dir), output_dir)
