"""Tests that the CLI forwards paths and settings to jobs."""

import inspect

import pytest
from made_up import HOUR, MIDNIGHT, MINUTE, Ping, create_messages_df, create_pings_df
from support import get_data_dir, collect_sorted_tuples

from cabtrail import cli
from cabtrail.sinks import avro, stores
from cabtrail.streaming.fleet import ShiftStream


@pytest.fixture
def paths(tmp_path) -> list[str]:
    pings = [
        Ping("T", MIDNIGHT + minute * MINUTE, 10.40744, 57.64911)
        for minute in (0, 7, 20)
    ]
    create_messages_df(pings).write.parquet(f"{tmp_path}/input")
    return ["--input", f"{tmp_path}/input", "--output", f"{tmp_path}/output"]


def test_segment_backfill_applies_bbox_cell_length_window_and_timezone(spark, paths):
    settings = (
        "--box 10,57,11,58 --cell-length 6 --window-minutes 10 --zone Asia/Shanghai"
    )
    cli.main(["batch", "segments", *paths, *settings.split()])
    assert collect_sorted_tuples(
        stores.segments(spark, paths[-1]).read(), "code", "points[0].utc"
    ) == [
        ("20240228000000u4pruy", MIDNIGHT - 8 * HOUR),
        ("20240228002000u4pruy", MIDNIGHT - 8 * HOUR + 20 * MINUTE),
    ]


def test_history_jobs_filter_by_bbox_and_use_timezone_for_day_labels(spark, tmp_path):
    pings = [Ping("T", MIDNIGHT - HOUR, 10.40744, 57.64911), Ping("city", MIDNIGHT)]
    create_pings_df(pings).write.parquet(f"{tmp_path}/input")
    options = f"--input {tmp_path}/input --output {tmp_path} --box 10,57,11,58 --zone Asia/Shanghai"
    for job in ("store_history", "export_avro_points"):
        cli.main(["batch", job, *options.split()])
    for table in (stores.daily, avro.simple_points):
        assert [row[0] for row in table(spark, str(tmp_path)).read().collect()] == [
            "20240228-T"
        ]


def test_stream_can_be_rerun_after_reset(spark, paths, tmp_path):
    run_args = [
        "stream",
        "point_archive",
        *paths,
        "--state",
        f"{tmp_path}/state",
        "--box=all",
        "--once",
    ]
    reset_args = ["reset", "point_archive", *paths[2:]]
    for command, expected_count in [(run_args, 3), (reset_args, 0), (run_args, 3)]:
        cli.main(command)
        assert stores.point_archive(spark, paths[-1]).read().count() == expected_count


def test_stream_start_over_does_not_double_count(spark, paths, tmp_path):
    state_dir = f"{tmp_path}/state"
    for options in ([], ["--start-over"]):
        cli.main(["stream", "shifts", *paths, "--state", state_dir, "--once", *options])
        table = ShiftStream(spark, paths[-1], state_dir).table
        assert collect_sorted_tuples(table.read(), "n_pings") == [(3,)]
    assert table.generation() > 0


def test_named_query_writes_to_new_output_directory(spark, tmp_path):
    cli.main(
        [
            "query",
            "first_per_key",
            "--data",
            get_data_dir("sf0.001"),
            "--output",
            f"{tmp_path}/r",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/r").columns[0] == "cell_id"


def test_every_job_accepts_its_registered_settings():
    settings_by_job = {
        job.run: job.settings for job in cli.BATCH_JOBS.values()
    } | cli.STREAM_JOBS
    for job, settings in settings_by_job.items():
        assert set(settings) <= set(inspect.signature(job).parameters)


def test_rejects_malformed_bbox(paths):
    with pytest.raises(SystemExit):
        cli.main(["batch", "segments", *paths, "--box", "1,2,3"])
