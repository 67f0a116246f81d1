"""Query plans that run streaming jobs over the recorded feed, restarting each mid-stream."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from cabtrail.functions.clock import MINUTE_MS
from cabtrail.operators.segments import SegmentShape, flatten_segment_points
from cabtrail.scratch import create_scratch_dir
from cabtrail.sources.tables import read_messages, read_table
from cabtrail.streaming import aggregates, archive, fleet, occupancy, segments
from cabtrail.streaming.base import StreamJob
from cabtrail.streaming.replay import compute_even_split_points, replay

Job = TypeVar("Job", bound=StreamJob)


def ping_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed from its earliest message and store each message exactly once."""
    return _run_replay(archive.RawCopyStream, spark, data_dir).table.read()


def point_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a point archive keyed by fine cell, time and taxi."""
    return (
        _run_replay(archive.PointArchiveStream, spark, data_dir)
        .table.read()
        .drop("day")
    )


def segments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into 30-minute segments per cell and taxi, with 120 s of allowed lateness."""
    return flatten_segment_points(
        _run_replay(segments.SegmentStream, spark, data_dir).table.read()
    )


def occupancy_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pick-ups and drop-offs in the feed and publish one search document for each."""
    return _run_replay(occupancy.ChangeStream, spark, data_dir).table.read()


def trajectory_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan the feed out into daily trajectories, a cell-minute index and point documents."""
    job = _run_replay(archive.TrajectoryIndexStream, spark, data_dir)
    point_cols = "traj_id", "lon", "lat", "utc", "seq"
    daily_df = job.table.read().selectExpr(
        "'daily' AS target",
        "traj_id AS row_key",
        "string(utc) AS qualifier",
        *point_cols,
    )
    return daily_df.union(
        job.index.read().selectExpr(
            "'cell_minute'", "row_key", "qualifier", *point_cols
        )
    )


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and taxis in ``STRIP_BBOX`` per one-minute window closed by the watermark."""
    shape = SegmentShape(window_ms=MINUTE_MS)
    counts_df = _run_replay(
        aggregates.WindowCountStream, spark, data_dir, shape=shape
    ).table.read()
    return counts_df.groupBy("window_start").agg(
        F.sum("n_points").alias("n_pings"), count_distinct("taxi_id").alias("n_taxis")
    )


def stream_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per cell, taxi and 30-minute window, emitting once when the watermark passes."""
    return _run_replay(aggregates.WindowCountStream, spark, data_dir).table.read()


def stream_occupancy_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in passenger value for each ping, in arrival order."""
    return _run_replay(occupancy.DeltaStream, spark, data_dir).table.read()


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each taxi's deltas across two restarts. They sum to its last passenger value."""
    changes_df = _run_replay(
        occupancy.ChangeStream, spark, data_dir, n_instalments=3
    ).table.read()
    return changes_df.groupBy("taxi_id").agg(
        count("*").alias("n_changes"), F.sum("delta").alias("passenger")
    )


def latest_position_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each taxi's latest position and passenger value."""
    return _run_replay(aggregates.LatestPositionStream, spark, data_dir).table.read()


def deduplicate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by taxi and event time, keeping the first message."""
    return (
        _run_replay(aggregates.FirstMessageStream, spark, data_dir)
        .table.read()
        .drop("day")
    )


def trips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each passenger trip as soon as its drop-off arrives."""
    return _run_replay(occupancy.TripStream, spark, data_dir).table.read()


def sliding_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain pick-up and drop-off counts per cell over a 30-minute sliding window."""
    return (
        _run_replay(occupancy.SlidingDemandStream, spark, data_dir)
        .table.read()
        .drop("day")
    )


def zone_crossings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a taxi enters or exits a zone."""
    zones_df = read_table(spark, data_dir, "zones")
    return _run_replay(
        fleet.ZoneCrossingStream, spark, data_dir, zones=zones_df
    ).table.read()


def shifts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each taxi's pings into shifts using a 30-minute inactivity gap."""
    return _run_replay(fleet.ShiftStream, spark, data_dir).table.read().drop("day")


def _run_replay(
    job_type: type[Job],
    spark: SparkSession,
    data_dir: str,
    n_instalments: int = 2,
    **options,
) -> Job:
    scratch_dir = create_scratch_dir(spark)
    job = job_type(spark, f"{scratch_dir}/output", f"{scratch_dir}/state", **options)
    messages_df = read_messages(spark, data_dir)
    replay(job, messages_df, compute_even_split_points(messages_df, n_instalments))
    return job
