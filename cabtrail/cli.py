"""Run streaming jobs, batch jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cabtrail.functions import clock, geohash
from cabtrail.functions.geo import CITY_BBOX, STRIP_BBOX, BoundingBox
from cabtrail.jobs import (
    backfill,
    exports,
    ingest,
    maintenance,
    migration,
    trajectories,
)
from cabtrail.operators.parsing import FeedConfig
from cabtrail.operators.segments import SegmentShape
from cabtrail.plans.catalog import get_named_queries
from cabtrail.session import build_session
from cabtrail.sinks.stores import KEYED_STORES
from cabtrail.sources.feed import read_file_stream, read_kafka_stream
from cabtrail.sources.tables import read_with_schema, read_lines
from cabtrail.streaming import aggregates, archive, fleet, occupancy, segments

TEXT_FILES = "text"
NAMED_BBOXES = {"city": CITY_BBOX, "strip": STRIP_BBOX, "all": None}


class BatchJobSpec(NamedTuple):
    """A batch job's entry point, input table type and supported settings."""

    run: Callable
    reads: str
    settings: tuple[str, ...] = ()
    box: BoundingBox | None = None


STREAM_JOBS = {
    archive.PointArchiveStream: ("cell_length",),
    segments.SegmentStream: ("shape", "delay_s"),
    occupancy.ChangeStream: (),
    archive.TrajectoryIndexStream: (),
    archive.RawCopyStream: (),
    occupancy.DeltaStream: (),
    occupancy.TripStream: (),
    occupancy.SlidingDemandStream: (),
    fleet.ZoneCrossingStream: ("zones",),
    fleet.ShiftStream: (),
    aggregates.LatestPositionStream: (),
    aggregates.FirstMessageStream: (),
    aggregates.FirstPointStream: (),
    aggregates.WindowCountStream: ("shape", "delay_s"),
}

BATCH_JOBS = {
    "ingest": BatchJobSpec(ingest.ingest_pings, "ping_messages", ("rules",)),
    "ingest_zero_filled": BatchJobSpec(
        ingest.ingest_zero_filled, "ping_messages", ("rules",)
    ),
    "point_archive": BatchJobSpec(
        backfill.backfill_archive, "ping_messages", ("rules", "cell_length"), STRIP_BBOX
    ),
    "segments": BatchJobSpec(
        backfill.backfill_segments, "ping_messages", ("rules", "shape"), STRIP_BBOX
    ),
    "repair_segments": BatchJobSpec(
        backfill.repair_segments, "ping_messages", ("rules", "shape"), STRIP_BBOX
    ),
    "merge_pings": BatchJobSpec(
        backfill.merge_into_segments, "pings", ("rules", "shape"), STRIP_BBOX
    ),
    "cell_minute": BatchJobSpec(
        backfill.backfill_cell_minute, "ping_messages", ("rules",), CITY_BBOX
    ),
    "occupancy_changes": BatchJobSpec(
        backfill.backfill_changes, TEXT_FILES, ("rules",), CITY_BBOX
    ),
    "load_days": BatchJobSpec(
        trajectories.load_days, "ping_messages", ("rules",), CITY_BBOX
    ),
    "rebuild": BatchJobSpec(maintenance.rebuild_stores, "ping_messages", ("rules",)),
    "store_history": BatchJobSpec(
        trajectories.store_history, "pings", ("box", "zone"), CITY_BBOX
    ),
    "clean_tracks": BatchJobSpec(
        trajectories.clean_tracks, "pings", ("box",), CITY_BBOX
    ),
    "export_documents": BatchJobSpec(
        exports.export_documents, "pings", ("box",), CITY_BBOX
    ),
    "export_csv": BatchJobSpec(exports.export_csv, "pings"),
    "export_avro_points": BatchJobSpec(
        exports.export_avro_points, "pings", ("box", "zone"), CITY_BBOX
    ),
    "export_avro_segments": BatchJobSpec(
        exports.export_avro_segments, "stored_segments"
    ),
    "import_archive": BatchJobSpec(migration.import_archive, "archived_points"),
    "import_segments": BatchJobSpec(migration.import_segments, "stored_segments"),
    "import_index": BatchJobSpec(migration.import_index, "index_cells"),
    "migrate_archive": BatchJobSpec(migration.migrate_archive, "archived_points"),
    "migrate_index": BatchJobSpec(migration.migrate_index, "index_cells"),
}

MAINTENANCE_JOBS = {
    "reset": maintenance.reset_stores,
    "compact": maintenance.compact_stores,
    "obsolete": maintenance.print_obsolete,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args.command(build_session(), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="cabtrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    stream_parser = subparsers.add_parser("stream", help="Run a streaming job.")
    stream_subparsers = stream_parser.add_subparsers(required=True, metavar="JOB")
    for job, settings in STREAM_JOBS.items():
        sub = stream_subparsers.add_parser(job.name, help=_get_docstring_summary(job))
        sub.set_defaults(command=_run_stream, job=job)
        sub.add_argument(
            "--input", required=True, help="landing folder, or topic with --kafka"
        )
        sub.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
        sub.add_argument("--output", required=True, help="folder of the output tables")
        sub.add_argument("--state", required=True, help="folder of the job's progress")
        sub.add_argument(
            "--batch-size", type=int, help="files or Kafka messages per micro-batch"
        )
        sub.add_argument("--preview-rows", type=int, default=5, help="0 prints nothing")
        sub.add_argument(
            "--once", action="store_true", help="stop when the feed is drained"
        )
        sub.add_argument(
            "--start-over", action="store_true", help="reset the job's outputs first"
        )
        _add_setting_arguments(sub, ("rules", *settings), job.default_box)

    batch_parser = subparsers.add_parser("batch", help="Run a batch job.")
    batch_subparsers = batch_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in BATCH_JOBS.items():
        sub = batch_subparsers.add_parser(name, help=_get_docstring_summary(job.run))
        sub.set_defaults(command=_run_batch, job=job)
        sub.add_argument("--input", required=True, help=f"path of the {job.reads} data")
        sub.add_argument("--output", required=True, help="folder of the output tables")
        _add_setting_arguments(sub, job.settings, job.box)

    for name, job in MAINTENANCE_JOBS.items():
        sub = subparsers.add_parser(name, help=_get_docstring_summary(job))
        sub.set_defaults(command=_run_maintenance, job=job)
        sub.add_argument("stores", nargs="+", choices=list(KEYED_STORES))
        sub.add_argument("--output", required=True, help="folder of the output tables")

    query_parser = subparsers.add_parser("query", help="Run a named query.")
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in get_named_queries().items():
        sub = query_subparsers.add_parser(name, help=_get_docstring_summary(query))
        sub.set_defaults(command=_run_query, query=query)
        sub.add_argument("--data", required=True, help="folder of the fleet's tables")
        sub.add_argument(
            "--output", help="new Parquet folder; without it, some rows are printed"
        )
    return parser


def parse_box(text: str) -> BoundingBox | None:
    """Parse a bounding box from a preset name or ``min_lon,min_lat,max_lon,max_lat``."""
    return (
        NAMED_BBOXES[text]
        if text in NAMED_BBOXES
        else BoundingBox(*map(float, text.split(",", 3)))
    )


def _add_setting_arguments(
    parser: argparse.ArgumentParser, names: Sequence[str], box: BoundingBox | None
) -> None:
    parser.set_defaults(settings=names)
    if "rules" in names or "box" in names:
        box_help = "city, strip, all, or min_lon,min_lat,max_lon,max_lat"
        parser.add_argument("--box", type=parse_box, default=box, help=box_help)
    if "rules" in names or "zone" in names:
        parser.add_argument(
            "--zone", default=clock.UTC, help="the terminals' time zone"
        )
    if "rules" in names:
        parser.add_argument(
            "--strict", action="store_true", help="fail on any invalid line"
        )
        parser.add_argument(
            "--zero-fill", action="store_true", help="keep half-readable lines"
        )
    if "cell_length" in names:
        parser.add_argument("--cell-length", type=int, default=geohash.FINE_PRECISION)
    if "shape" in names:
        parser.add_argument("--cell-length", type=int, default=geohash.COARSE_PRECISION)
        parser.add_argument("--window-minutes", type=int, default=30)
    if "delay_s" in names:
        parser.add_argument(
            "--delay-seconds", type=int, default=segments.TOLERATED_DISORDER_S
        )
    if "zones" in names:
        parser.add_argument("--zones", required=True, help="path of the zones table")


def _read_settings(spark: SparkSession, args: argparse.Namespace) -> dict:
    readers = {
        "rules": lambda: FeedConfig(args.box, args.zone, args.strict, args.zero_fill),
        "box": lambda: args.box or BoundingBox(-180.0, -90.0, 180.0, 90.0),
        "zone": lambda: args.zone,
        "cell_length": lambda: args.cell_length,
        "shape": lambda: SegmentShape(
            args.cell_length, args.window_minutes * clock.MINUTE_MS
        ),
        "delay_s": lambda: args.delay_seconds,
        "zones": lambda: read_with_schema(spark, args.zones, "zones"),
    }
    return {name: readers[name]() for name in args.settings}


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _read_settings(spark, args)
    job = args.job(
        spark, args.output, args.state, preview_rows=args.preview_rows, **settings
    )
    if args.kafka:
        stream_df = read_kafka_stream(spark, args.kafka, args.input, args.batch_size)
    else:
        stream_df = read_file_stream(spark, args.input, args.batch_size)
    if args.start_over:
        job.reset()
    job.start(stream_df, args.once).awaitTermination()


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    input_df = _read_input(spark, args.input, args.job.reads)
    args.job.run(input_df, args.output, **_read_settings(spark, args))


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    args.job(spark, args.output, args.stores)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = args.query(spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _read_input(spark: SparkSession, path: str, input_type: str) -> DataFrame:
    return (
        read_lines(spark, path)
        if input_type == TEXT_FILES
        else read_with_schema(spark, path, input_type)
    )


def _get_docstring_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")
