"""Tests for batch job outputs, including idempotency and recovery from interrupted runs."""

import json
import math
import random
import struct
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from made_up import (
    DAY,
    MIDNIGHT,
    SECOND,
    Ping,
    encode_avro_point,
    encode_avro_long,
    create_messages_df,
    create_pings_df,
)
from support import get_data_dir, create_df, collect_sorted_tuples

from cabtrail import schemas
from cabtrail.jobs import backfill, exports, maintenance, migration, trajectories
from cabtrail.operators import legacy, parsing, segments
from cabtrail.sinks import avro, stores
from cabtrail.sinks.dataset import Dataset
from cabtrail.sources.tables import read_lines, read_table


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def set_aside(spark, output: str, name: str):
    return spark.read.parquet(f"{output}/{name}")


def test_long_segment_is_paginated_and_upsert_replaces_all_pages(spark, output):
    times = [MIDNIGHT + second * SECOND for second in (9, 3, 3, 7, 1, 8, 2)]
    table = stores.segments(spark, output)
    table.upsert(
        segments.build_segments(
            create_pings_df(Ping("T", t) for t in times), page_points=3
        )
    )
    assert collect_sorted_tuples(table.read(), "first_pos", "size(points)") == [
        (1, 3),
        (4, 3),
        (7, 1),
    ]
    assert collect_sorted_tuples(
        segments.flatten_segment_points(table.read()), "pos", "utc"
    ) == list(enumerate(times, 1))
    assert segments.get_segment_timelines(table.read()).first().utc_list == ",".join(
        map(str, times)
    )
    assert segments.get_segment_extents(table.read()).first()[2:] == (
        7,
        times[0],
        times[-1],
    )

    backfill.backfill_segments(create_messages_df([Ping("T", MIDNIGHT)]), output)
    assert collect_sorted_tuples(
        segments.flatten_segment_points(table.read()), "pos", "utc"
    ) == [(1, MIDNIGHT)]


@pytest.mark.parametrize(
    ("job", "store"),
    [
        (backfill.backfill_archive, "point_archive"),
        (backfill.backfill_segments, "segments"),
        (backfill.repair_segments, "segments"),
        (backfill.backfill_cell_minute, "cell_minute"),
    ],
)
def test_backfill_is_idempotent_and_compaction_preserves_rows(
    spark, output, job, store
):
    table = stores.KEYED_STORES[store](spark, output)
    job(
        create_messages_df([Ping("untouched", MIDNIGHT), Ping("T", MIDNIGHT + SECOND)]),
        output,
    )
    messages_df = create_messages_df(
        [Ping("T", MIDNIGHT), Ping("T", MIDNIGHT, speed=1.0), "garbage"]
    )
    job(messages_df, output)
    rows_before_rerun = collect_sorted_tuples(table.read())
    assert "untouched" in str(rows_before_rerun)
    job(messages_df, output)
    maintenance.compact_stores(spark, output)
    assert collect_sorted_tuples(table.read()) == rows_before_rerun
    assert collect_sorted_tuples(
        stores.quarantine(spark, output, job.__name__).read(), "line"
    ) == [("garbage",)]


def test_store_history_partitions_by_day_sorts_by_taxi_and_time_and_is_idempotent(
    spark, odd_dir, output
):
    pings_df = read_table(spark, odd_dir, "pings")
    first_run, second_run = (
        collect_sorted_tuples(trajectories.store_history(pings_df, output))
        for _ in range(2)
    )
    assert first_run == second_run
    files = list(Path(output).glob("daily/*/day=20240228/*.parquet"))
    assert files
    for path in files:
        keys = [(row["traj_id"], row["utc"]) for row in pq.read_table(path).to_pylist()]
        assert keys == sorted(keys) and all(
            traj_id.startswith("20240228-") for traj_id, _ in keys
        )


def test_daily_loads_resume_after_interruption_without_rewriting_other_days(
    spark, output, monkeypatch
):
    def create_message(seq: int, arrival_day: int, ping: Ping) -> tuple:
        received_at = datetime.fromtimestamp(
            (MIDNIGHT + arrival_day * DAY) / SECOND, timezone.utc
        )
        return seq, received_at, None, ping.line()

    messages_df = create_df(
        [
            create_message(1, 0, Ping("T", MIDNIGHT - SECOND)),
            create_message(2, 0, Ping("T", MIDNIGHT)),
            create_message(9, 0, Ping("U", MIDNIGHT)),
            create_message(4, 1, Ping("T", MIDNIGHT, speed=1.0)),
            create_message(5, 1, Ping("U", MIDNIGHT, speed=1.0)),
            create_message(6, 1, Ping("V", MIDNIGHT)),
        ],
        schemas.TABLES["ping_messages"],
    )
    original_append = Dataset.append

    def fail_before_logging_second_load(self, rows, tag=""):
        if "/daily_load_log/" in self.path and "20240229" in tag:
            raise InterruptedError
        original_append(self, rows, tag)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Dataset, "append", fail_before_logging_second_load)
        trajectories.load_days(messages_df, output)
    for _ in range(2):
        assert collect_sorted_tuples(trajectories.load_days(messages_df, output)) == [
            ("20240228", "20240227", 1, 1, 0, 1),
            ("20240228", "20240228", 2, 2, 0, 2),
            ("20240229", "20240228", 3, 1, 2, 3),
        ]
    assert collect_sorted_tuples(stores.daily(spark, output).read(), "seq") == [
        (1,),
        (4,),
        (6,),
        (9,),
    ]
    assert len(list(Path(output).glob("daily/*/day=20240227"))) == 1

    late_message_df = create_df(
        [create_message(10, 1, Ping("W", MIDNIGHT))], schemas.TABLES["ping_messages"]
    )
    load_log = collect_sorted_tuples(
        trajectories.load_days(messages_df.union(late_message_df), output)
    )
    assert load_log[2:] == [("20240229", "20240228", 4, 1, 3, 4)]


def test_daily_files_have_disjoint_key_ranges_and_split_hot_key(spark, output):
    taxi_ids = ["hot" if n % 2 else f"T{n % 50}" for n in range(4_000)]
    pings_df = create_pings_df(
        [Ping(taxi_id, MIDNIGHT + n * SECOND) for n, taxi_id in enumerate(taxi_ids)]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        trajectories.store_history(pings_df, output)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    paths = Path(output).glob("daily/*/day=20240228/*.parquet")
    keys_per_file = [
        pq.read_table(path, columns=["traj_id", "utc"]).to_pylist() for path in paths
    ]
    keys_per_file = sorted(
        [tuple(row.values()) for row in rows] for rows in keys_per_file
    )
    assert sum(keys_per_file, []) == collect_sorted_tuples(
        pings_df, "'20240228-' || taxi_id", "utc"
    )
    assert sum(rows[-1][0].endswith("hot") for rows in keys_per_file) >= 3


def test_csv_export_preserves_byte_order_mark_in_first_taxi_id(output):
    pings_df = create_pings_df([Ping("\ufeffT", MIDNIGHT)] * 2).coalesce(1)
    assert (
        collect_sorted_tuples(exports.export_csv(pings_df, output), "left(line, 2)")
        == [("\ufeffT",)] * 2
    )


def test_malformed_payloads_are_quarantined_with_error_code(spark, output):
    writes_df = create_df(
        [(1, "key", "T", "T,cut off")], schemas.TABLES["archived_points"]
    )
    migration.migrate_archive(writes_df, output)
    quarantined_df = spark.read.parquet(f"{output}/quarantine/migrate_archive")
    assert collect_sorted_tuples(quarantined_df, "row_key", "payload", "error") == [
        ("key", "T,cut off", "bad_arity")
    ]


def test_interrupted_compaction_preserves_latest_records(spark, output):
    schema = schemas.TABLES["archived_points"]
    writes_df = create_df(
        [(1, "a", "T", "old"), (2, "a", "T", None), (3, "b", "T", "kept")], schema
    )
    migration.compact_exports({"archived_points": writes_df}, output)
    failing_df = writes_df.repartition(2).filter(
        "write_seq < 3 OR raise_error('lost') IS NULL"
    )
    with pytest.raises(Exception, match="lost"):
        migration.compact_exports({"archived_points": failing_df}, output)
    compacted = Dataset(spark, f"{output}/compacted/archived_points", schema)
    assert collect_sorted_tuples(compacted.read()) == [
        (2, "a", "T", None),
        (3, "b", "T", "kept"),
    ]


def test_backfill_changes_is_independent_of_input_file_layout(spark, tmp_path, output):
    lines = [
        Ping("T", MIDNIGHT + t * SECOND, passenger=p).line()
        for t, p in enumerate([1, 1, 0])
    ]
    for layout, files in {
        "one": [lines],
        "many": [lines[:0:-1], ["garbage"], lines],
    }.items():
        (tmp_path / layout).mkdir()
        for index, file_lines in enumerate(files):
            (tmp_path / layout / f"{index}.txt").write_text("\n".join(file_lines))
        changes_df = backfill.backfill_changes(
            read_lines(spark, str(tmp_path / layout)), output
        )
        assert collect_sorted_tuples(changes_df, "line", "delta") == [
            (lines[0], 1),
            (lines[2], -1),
        ]
        assert collect_sorted_tuples(
            stores.documents(spark, output, "line_change_documents").read()
        ) == [
            (str(MIDNIGHT), "30.55,114.36"),
            (str(MIDNIGHT + 2 * SECOND), "30.55,114.36"),
        ]


def test_spikes_are_detected_on_original_track_and_stored_separately(spark, output):
    lons = [114.8, 114.36, 114.8, 114.361, 114.362]
    pings_df = create_pings_df(
        Ping("T", MIDNIGHT + 30 * SECOND * i, lon) for i, lon in enumerate(lons)
    )
    cleaned_df = trajectories.clean_tracks(pings_df, output).orderBy("utc")
    assert [row.lon for row in cleaned_df.collect()] == [114.8, 114.361, 114.362]
    assert collect_sorted_tuples(set_aside(spark, output, "spikes"), "lon") == [
        (114.36,),
        (114.8,),
    ]


def test_csv_export_round_trips_valid_pings(spark, output):
    valid_pings = [
        Ping(' "车', MIDNIGHT, 114.0, 30.585937499999996, -1, 1e7, 1e-4),
        Ping("", MIDNIGHT),
    ]
    invalid_pings = [
        Ping("A,B", MIDNIGHT),
        Ping("A\n", MIDNIGHT),
        Ping("A", MIDNIGHT, speed=None),
    ]
    lines_df = exports.export_csv(create_pings_df(valid_pings + invalid_pings), output)
    parsed_df = parsing.get_valid_pings(parsing.parse_lines(lines_df))
    assert collect_sorted_tuples(parsed_df, *schemas.PING_COLUMNS) == sorted(
        ping.fields() for ping in valid_pings
    )
    assert collect_sorted_tuples(set_aside(spark, output, "quarantine/csv"), "seq") == [
        (3,),
        (4,),
        (5,),
    ]


def test_documents_are_exported_as_json_lines_with_two_string_fields(output):
    exports.export_documents(
        create_pings_df([Ping("T", MIDNIGHT, 114.0, 30.5)] * 2), output
    )
    text = "".join(
        path.read_text() for path in Path(output).glob("history_documents/*/*.json")
    )
    expected = {"time": str(MIDNIGHT), "location": "30.5,114.0"}
    assert [json.loads(line) for line in text.splitlines()] == [expected] * 2


def test_avro_exports_have_expected_field_names_and_order(spark, output):
    point = dict(
        zip((*schemas.PING_COLUMNS, "cell_id"), (*Ping("T", MIDNIGHT).fields(), "wt3m"))
    )
    point_lists = [[point], [], None, [None], [point | {"speed": None}]]
    writes = [(n, "code", f"T{n}", points) for n, points in enumerate(point_lists)]
    exports.export_avro_segments(
        create_df(writes, schemas.TABLES["stored_segments"]), output
    )
    exports.export_avro_points(
        create_pings_df([Ping("T", MIDNIGHT), Ping("T", MIDNIGHT, speed=None)]), output
    )

    def read_export(name: str):
        return (
            spark.read.format(avro.AVRO_FORMAT).load(f"{output}/{name}").drop("commit")
        )

    ping_fields = "taxiId time lon lat direction speed passenger utc cellID".split()
    assert read_export("pings").columns == ping_fields
    assert read_export("simple_points").columns == ["trajId", "lon", "lat", "utc"]
    assert read_export("segment_records").columns == ["points", "code", "taxiID"]
    assert (
        read_export("segment_records").selectExpr("inline(points)").columns
        == ping_fields
    )
    assert collect_sorted_tuples(read_export("segment_records"), "taxiID") == [
        ("T0",),
        ("T1",),
    ]
    assert set_aside(spark, output, "quarantine/avro_segments").count() == 3
    assert set_aside(spark, output, "quarantine/avro_points").count() == 1


def test_avro_datums_decode_losslessly():
    rng = random.Random(0)
    doubles = [
        0.0,
        -0.0,
        5e-324,
        2.2250738585072014e-308,
        math.inf,
        -math.inf,
        math.nan,
    ]
    doubles += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)]
    times = [0, -1, 63, 64, MIDNIGHT, 2**63 - 1, -(2**63)]
    points = [
        ("-" + "车A" * rng.randint(0, 60), value, -value, rng.choice(times))
        for value in doubles
    ]
    writes = [
        (n, "", "", encode_avro_point(p[0].encode(), *p[1:]))
        for n, p in enumerate(points)
    ]
    decoded_df = legacy.decode_index(create_df(writes, schemas.TABLES["index_cells"]))
    actual = collect_sorted_tuples(
        decoded_df.filter("error IS NULL"), "write_seq", "traj_id", "lon", "lat", "utc"
    )
    assert [repr(row[1:]) for row in actual] == [repr(point) for point in points]


def test_sample_index_values_round_trip_to_original_bytes(spark):
    decoded_rows = legacy.decode_index(
        read_table(spark, get_data_dir("sf0.01"), "index_cells")
    ).collect()
    valid_rows = [row for row in decoded_rows if row.error is None]
    assert 0.9 * len(decoded_rows) < len(valid_rows) < len(decoded_rows)
    for row in valid_rows:
        assert (
            encode_avro_point(row.traj_id.encode(), row.lon, row.lat, row.utc)
            == row.datum
        )


def test_index_migration_recovers_overwritten_taxis_and_quarantines_corrupt_datums(
    spark, output
):
    valid_datum = encode_avro_point(b"20240301-A-1", 1.0, 2.0, 7)
    # Deliberately corrupted test values.
    corrupt_datums = [
        None,
        b"",
        b"\xff" * 11,
        valid_datum[:-1],
        valid_datum[:5],
        valid_datum + b"\x00",
        encode_avro_long(-1) + valid_datum[-17:],
        encode_avro_long(2**40) + valid_datum[1:],
        encode_avro_point(b"20240301-\xff", 1.0, 2.0, 7),
        encode_avro_point(b"no hyphen", 1.0, 2.0, 7),
    ]
    datums = [
        encode_avro_point(b"20240301-A-1", 9.0, 9.0, 7),
        valid_datum,
        encode_avro_point(b"20240301-A-2", 3.0, 4.0, 7),
        encode_avro_point(b"20240301-", 5.0, 6.0, 7),
        *corrupt_datums,
    ]
    writes = [(n, "key", "A7", datum) for n, datum in enumerate(datums)]
    migrated_df = migration.migrate_index(
        create_df([*writes, writes[1]], schemas.TABLES["index_cells"]), output
    )
    assert collect_sorted_tuples(migrated_df) == [
        ("key", "7", 3, "", "20240301-", 5.0, 6.0, 7),
        ("key", "A-17", 1, "A-1", "20240301-A-1", 1.0, 2.0, 7),
        ("key", "A-27", 2, "A-2", "20240301-A-2", 3.0, 4.0, 7),
    ]
    assert set_aside(spark, output, "quarantine/migrate_index").count() == len(
        corrupt_datums
    )
