"""Tests for streaming jobs: micro-batch boundaries, crash recovery, resets and late data."""

import logging
from collections import Counter
from pathlib import Path

import pytest
from made_up import DAY, HOUR, MIDNIGHT, MINUTE, SECOND, Ping, create_messages_df, place
from pyspark.errors import StreamingQueryException
from support import create_df, collect_sorted_tuples

from cabtrail import schemas, scratch
from cabtrail.functions.geo import CITY_BBOX
from cabtrail.jobs.backfill import merge_into_segments
from cabtrail.jobs.maintenance import reset_stores
from cabtrail.operators.parsing import FeedConfig
from cabtrail.operators.segments import flatten_segment_points
from cabtrail.sinks import dataset
from cabtrail.sinks.dataset import Dataset
from cabtrail.sources.feed import read_file_stream, decode_kafka_records
from cabtrail.streaming import aggregates, archive, base, fleet, occupancy, segments


class StreamingJobHarness:
    """Run a job on a landing directory. Each delivery restarts the query for one micro-batch."""

    def __init__(self, spark, base_dir, job_class, **options):
        self.landing = f"{base_dir}/landing"
        self.n_sent = 0
        self.job = job_class(
            spark, f"{base_dir}/output", f"{base_dir}/state", **options
        )

    def send(self, *messages):
        batch = create_messages_df(messages).selectExpr(
            f"seq + {self.n_sent} AS seq", "line"
        )
        self.n_sent += len(messages)
        batch.coalesce(1).write.mode("append").parquet(self.landing)

    def deliver(self, *messages):
        self.send(*messages)
        return self.resume()

    def resume(self):
        return self.job.catch_up(read_file_stream(self.job.spark, self.landing))

    def deliver_with_crash(self, *messages):
        """Fail after all writes complete but before the batch is committed, then resume."""
        original_write = self.job.write

        def write_and_crash(df, batch):
            original_write(df, batch)
            raise InterruptedError("made-up crash")

        self.job.write = write_and_crash
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            self.deliver(*messages)
        self.job.write = original_write
        self.resume()

    def stored(self, *columns):
        return collect_sorted_tuples(self.job.table.read(), *columns)


@pytest.fixture
def stream(spark, tmp_path):
    return lambda job_class, **options: StreamingJobHarness(
        spark, tmp_path, job_class, **options
    )


def at(minute: float, passenger: int = 0, taxi: str = "T", **readings) -> Ping:
    return Ping(taxi, MIDNIGHT + int(minute * MINUTE), passenger=passenger, **readings)


def test_window_closes_at_exact_ping_within_batch(stream, caplog, capsys):
    harness = stream(segments.SegmentStream)
    harness.deliver("garbage")
    harness.deliver(at(0), at(29))
    harness.deliver_with_crash(Ping("T", MIDNIGHT + 32 * MINUTE - SECOND), at(10))
    assert harness.stored() == []
    with caplog.at_level(logging.WARNING):
        harness.deliver_with_crash(
            at(11), at(32, taxi="elsewhere", lon=0.0), at(12), at(33)
        )
    harness.deliver(at(13))

    stored = collect_sorted_tuples(
        flatten_segment_points(harness.job.table.read()), "code", "pos", "seq"
    )
    assert stored == [
        ("20240228000000wt3m", pos, seq) for pos, seq in enumerate([2, 3, 5, 6], 1)
    ]
    assert collect_sorted_tuples(harness.job.late_pings.read(), "seq") == [(8,), (10,)]
    assert collect_sorted_tuples(harness.job.quarantine.read()) == [
        (1, "garbage", "bad_arity")
    ]
    assert "Dropped 1 pings as late" in caplog.text
    assert "20240228000000wt3m" in capsys.readouterr().out

    harness.deliver(at(62))
    assert harness.stored("code", "points.seq")[1] == ("20240228003000wt3m", [4, 9])
    merge_into_segments(harness.job.late_pings.read(), harness.job.output)
    assert harness.stored("points.seq") == [([2, 5, 6, 8, 10, 3],), ([4, 9],)]


def test_watermark_advances_on_out_of_area_pings_and_retains_open_windows(stream):
    harness = stream(aggregates.WindowCountStream)
    harness.deliver(at(0), at(31))
    harness.deliver_with_crash(at(10), at(32, lon=0.0))
    assert harness.stored("code", "n_points") == [("20240228000000wt3m", 2)]
    query = harness.deliver(at(15), "garbage")
    assert query.recentProgress[0].stateOperators[0].numRowsDroppedByWatermark == 1
    assert harness.stored("code", "n_points") == [("20240228000000wt3m", 2)]
    assert collect_sorted_tuples(harness.job.late_pings.read(), "seq") == [(5,)]
    assert collect_sorted_tuples(harness.job.quarantine.read()) == [
        (6, "garbage", "bad_arity")
    ]


def test_backlog_pings_are_either_counted_or_stored_as_late(spark, stream):
    harness = stream(aggregates.WindowCountStream)
    for minutes in [(0, 32), (1,), (2, 31), (3, 500)]:
        harness.send(*map(at, minutes))
    harness.job.catch_up(read_file_stream(spark, harness.landing, files_per_batch=1))
    assert harness.stored("first_utc", "n_points") == [(at(0).utc, 2), (at(31).utc, 2)]
    assert collect_sorted_tuples(harness.job.late_pings.read(), "utc") == [
        (at(2).utc,),
        (at(3).utc,),
    ]


def test_watermark_follows_slowest_active_partition(spark, stream, monkeypatch):
    monkeypatch.setattr(segments, "IDLE_BATCHES", 2)
    harness = stream(segments.SegmentStream)
    offsets = Counter()
    schema = "partition INT, offset BIGINT, value BINARY"

    def run_batch(*records: tuple[int, float]) -> tuple[int, int]:
        rows = []
        for partition, minute in records:
            offsets[partition] += 1
            line = at(minute, taxi=str(partition)).line()
            rows.append((partition, offsets[partition], line.encode()))
        create_df(rows, schema).write.mode("append").parquet(harness.landing)
        harness.job.catch_up(
            decode_kafka_records(
                spark.readStream.schema(schema).parquet(harness.landing)
            )
        )
        return (
            flatten_segment_points(harness.job.table.read()).count(),
            harness.job.late_pings.read().count(),
        )

    # Two hours of data in eight skewed partitions, whose ping rates differ by up to 60x.
    intervals = [1, 2, 3, 5, 10, 20, 30, 60]
    backlog = [
        (p, minute)
        for p, step in enumerate(intervals)
        for minute in range(0, 121, step)
    ]
    n_in_closed_windows = sum(minute < 90 for _, minute in backlog)
    assert run_batch(*backlog, (0, 5), (0, 150), (0, 100)) == (n_in_closed_windows, 1)
    assert run_batch((0, 200)) == (n_in_closed_windows, 1)
    assert run_batch((0, 201)) == (len(backlog) + 2, 1)
    assert run_batch((7, 121), (7, 181), (0, 900)) == (len(backlog) + 2, 2)


def test_long_running_stream_bounds_commit_directory_count(
    spark, stream, monkeypatch, tmp_path
):
    monkeypatch.setattr(dataset, "MERGED_FOLDERS", 3)
    monkeypatch.setattr(dataset, "RETAINED_WRITES", 0)
    monkeypatch.setattr(base, "MAX_STATE_FOLDERS", 2)
    harness = stream(occupancy.DeltaStream)
    for minute in range(11):
        harness.send(at(minute, minute + 1))
    harness.job.catch_up(read_file_stream(spark, harness.landing, files_per_batch=1))
    assert harness.stored("seq", "delta") == [(seq, 1) for seq in range(1, 12)]
    commit_counts = Counter(path.parent.name for path in tmp_path.rglob("commit=*"))
    assert commit_counts["taxis"] <= 3 and commit_counts.total() <= 9


@pytest.mark.parametrize("job", [fleet.ShiftStream, aggregates.FirstMessageStream])
def test_batch_prunes_day_partitions_and_cleans_up_staging(
    stream, job, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: f"{tmp_path}/shared")
    harness = stream(job)
    harness.deliver(at(0), Ping("T", MIDNIGHT + 9 * DAY))
    # Corrupt the old partition so that the batch fails if it is read.
    [old_partition_file] = Path(harness.job.table.path).glob("*/day=20240228/*.parquet")
    old_partition_file.write_text("damaged")
    harness.deliver(Ping("T", MIDNIGHT + 9 * DAY))
    assert harness.job.table.read().filter("day = '20240308'").count() == 1
    assert list(tmp_path.glob("shared/*")) == []


def test_multi_day_shift_is_reloaded_and_extended_in_both_directions(stream):
    harness = stream(fleet.ShiftStream)
    harness.deliver(*map(at, range(0, 5_001, 25)))
    harness.deliver(at(5_010), at(-20))
    harness.deliver_with_crash(at(5_020))
    expected = [(at(-20).utc, at(5_020).utc, 204)]
    assert harness.stored("start_utc", "end_utc", "n_pings") == expected


def test_stream_downsamples_to_first_arrival_per_cell_and_minute(stream):
    harness = stream(aggregates.FirstPointStream)
    harness.deliver(at(0.5), at(0, taxi="U"), at(1))
    harness.deliver_with_crash(at(0.2), at(0.2, lat=30.6))
    assert harness.stored("seq", "row_key") == [
        (1, "wt3m202402280000"),
        (3, "wt3m202402280001"),
        (5, "wt3q202402280000"),
    ]


def test_lenient_stream_archives_partially_parsed_lines(stream):
    harness = stream(
        archive.PointArchiveStream, rules=FeedConfig(CITY_BBOX, zero_fill=True)
    )
    harness.deliver("T,2019-05-31 08:00:00,114.36,30.52,90,fast,1,x", "garbage")
    expected = [("wt3md7fr0", "T,2019-05-31 08:00:00,114.36,30.52,90.0,0.0,0,0")]
    assert harness.stored("row_key", "payload") == expected
    assert collect_sorted_tuples(harness.job.quarantine.read(), "seq") == [(2,)]


def test_change_stream_writes_exactly_once_across_crashes_and_compaction(
    stream, monkeypatch
):
    monkeypatch.setattr(base, "MAX_STATE_FOLDERS", 1)
    harness = stream(occupancy.ChangeStream)
    harness.deliver(at(5, 0), at(6, 1), at(6, 1, "U"))
    harness.deliver_with_crash(at(7, 1), at(1, 0), at(8, 5, lat=31.0), at(9, 2))
    harness.deliver(at(10, 2), at(600, 0, "U"))
    assert harness.stored("seq", "delta") == [(2, 1), (3, 1), (5, -1), (7, 2), (9, -1)]
    assert harness.job.documents.read().count() == 5


def test_running_stream_processes_backlog_per_file_then_picks_up_new_files(
    spark, stream, monkeypatch
):
    monkeypatch.setattr(base, "TRIGGER_INTERVAL", "100 milliseconds")
    harness = stream(occupancy.DeltaStream)
    harness.send(at(0, 1))
    harness.send(at(1, 3))
    query = harness.job.start(
        read_file_stream(spark, harness.landing, files_per_batch=1)
    )
    try:
        query.processAllAvailable()
        harness.send(at(2, 0))
        query.processAllAvailable()
    finally:
        query.stop()
    assert harness.stored("seq", "delta") == [(1, 1), (2, 2), (3, -3)]
    assert len(harness.job.table.folders()) == 3


def test_sinks_are_consistent_after_recovery_from_partial_write(stream, monkeypatch):
    harness = stream(archive.TrajectoryIndexStream)
    harness.deliver(at(0))
    original_write_batch = Dataset.write_batch

    def fail_on_index_write(self, *args):
        if self.path == harness.job.index.path:
            raise InterruptedError("made-up crash")
        original_write_batch(self, *args)

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Dataset, "write_batch", fail_on_index_write)
        harness.deliver(at(0, lat=30.6))
    harness.resume()
    assert harness.stored("traj_id", "lat") == [("20240228-T", 30.6)]
    keys = collect_sorted_tuples(harness.job.index.read(), "row_key")
    assert keys == [("wt3m202402280000",), ("wt3q202402280000",)]
    assert harness.job.documents.read().count() == 2


def test_reset_replays_stream_from_earliest_message(spark, stream):
    harness = stream(archive.TrajectoryIndexStream)
    harness.deliver(at(0), "garbage")
    reset_stores(spark, harness.job.output, ["cell_minute"])
    assert harness.job.index.read().count() == 0
    harness.deliver(at(1))
    assert (
        collect_sorted_tuples(harness.job.index.read(), "seq")
        == harness.stored("seq")
        == [(1,), (3,)]
    )
    assert (
        harness.job.documents.read().count(),
        harness.job.quarantine.read().count(),
    ) == (2, 1)


def test_archive_keeps_last_arrival_and_prints_preview(stream, capsys):
    harness = stream(archive.PointArchiveStream)
    harness.deliver(at(0, taxi="shown"), at(600, taxi="shown"))
    harness.deliver_with_crash(at(0, 1, taxi="shown"))
    assert harness.stored("seq") == [(2,), (3,)]
    assert "shown" in capsys.readouterr().out


def test_strict_stream_fails_on_invalid_line(stream):
    harness = stream(
        archive.PointArchiveStream, rules=FeedConfig(CITY_BBOX, strict=True)
    )
    with pytest.raises(StreamingQueryException, match="Invalid line: bad_arity"):
        harness.deliver(at(0), "garbage")
    assert harness.stored() == []


def test_trip_stays_open_across_batches_and_ignores_stale_pings(stream):
    harness = stream(occupancy.TripStream)
    harness.deliver(at(0, 0), at(1, 1))
    harness.deliver(at(1, 0), at(0.5, 0), at(0, 0, "U"))
    harness.deliver_with_crash(at(400, 2, lat=30.56), at(401, 0, lat=30.57), at(402, 1))
    [(pickup, dropoff, n_points, distance)] = harness.stored(
        "pickup_utc", "dropoff_utc", "n_points", "distance_m"
    )
    assert (pickup, dropoff, n_points) == (at(1).utc, at(401).utc, 3)
    assert distance == pytest.approx(2223.9, abs=0.1)


def test_late_ping_merges_two_shifts_and_removes_originals(stream):
    harness = stream(fleet.ShiftStream)
    harness.deliver(at(10), at(40, 1), at(200))
    assert len(harness.stored()) == 3
    harness.deliver_with_crash(at(39), at(0))
    assert harness.stored("start_utc", "end_utc", "n_pings", "n_occupied") == [
        (at(0).utc, at(40).utc, 4, 1),
        (at(200).utc, at(200).utc, 1, 0),
    ]


def test_late_change_is_counted_once_per_sliding_window(stream):
    harness = stream(occupancy.SlidingDemandStream)
    harness.deliver(at(1, 1), at(900, 1))
    harness.deliver_with_crash(at(2, 0), at(3, 1, "U"))
    expected = [(at(start).utc, 2, 1) for start in (-20, -10, 0)]
    assert harness.stored("window_start", "n_pickups", "n_dropoffs") == expected


def test_zone_state_persists_while_taxi_is_inactive(stream):
    ring = [
        dict(zip(("lon", "lat"), place(*xy))) for xy in [(-99, -99), (99, -99), (0, 99)]
    ]
    zones = create_df([(7, "rank", "rank", ring)], schemas.TABLES["zones"])
    harness = stream(fleet.ZoneCrossingStream, zones=zones)
    harness.deliver(at(0))
    harness.deliver(at(1, taxi="U", lat=30.6))
    harness.deliver_with_crash(at(2), at(3, lat=30.6))
    assert harness.stored("seq", "zone_id", "crossing") == [
        (1, 7, "enter"),
        (4, 7, "exit"),
    ]


def test_deduplication_keeps_first_message_regardless_of_lateness(stream):
    harness = stream(aggregates.FirstMessageStream)
    harness.deliver(at(0), at(0, 1), Ping("T", MIDNIGHT + 100 * HOUR))
    harness.deliver_with_crash(at(0, 2), at(-500), at(-500))
    harness.deliver(at(-500))
    assert harness.stored("seq") == [(1,), (3,), (5,)]


def test_late_ping_is_counted_without_updating_latest_position(stream):
    harness = stream(aggregates.LatestPositionStream)
    harness.deliver(at(5), at(5, lat=30.6))
    harness.deliver_with_crash(at(4))
    harness.deliver(at(3))
    assert harness.stored("seq", "lat", "n_pings") == [(2, 30.6, 4)]
