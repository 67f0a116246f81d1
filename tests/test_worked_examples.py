"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from made_up import LAT, LON, MIDNIGHT, SECOND, Ping
from support import (
    create_arrow_table,
    encode_geohash_by_bisection,
    collect_sorted_tuples,
)

from cabtrail import schemas
from cabtrail.plans.catalog import get_named_queries

QUERIES = get_named_queries()
# Stops are 0.01 degrees apart on one meridian, each in its own six-character geohash cell.
STEP_M = math.radians(0.01) * 6_371_000


def lat(stop: float) -> float:
    return LAT + stop / 100


def cell(stop: int, precision: int = 6) -> str:
    return encode_geohash_by_bisection(LON, lat(stop), precision)


def to_utc(offset_s: float) -> int:
    return MIDNIGHT + int(offset_s * SECOND)


def make_ping(
    taxi_id: str, offset_s: int, stop: int, passenger: int | None, speed: float = 30.0
) -> Ping:
    return Ping(taxi_id, to_utc(offset_s), LON, lat(stop), passenger, speed)


def build_history_rows(pings) -> list[tuple]:
    return [(seq, *ping.fields()) for seq, ping in enumerate(pings, 1)]


def write_tables(data_dir, **tables) -> str:
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def assert_rows(df, expected: list[tuple]) -> None:
    expected = sorted(
        expected, key=lambda row: [(value is not None, value) for value in row]
    )
    assert collect_sorted_tuples(df) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


# Rows are (offset_s, stop, passenger, speed). A's first ping is corrected and its third is duplicated.
# It then has a gap of exactly five minutes, and later one a second longer. C makes a detour.
DRIVES_BY_TAXI = {
    "A": [
        *[
            (0, 5, 0),
            (0, 0, 1, 10.0),
            (60, 1, 1, 0.0),
            (60, 1, 1, 0.0),
            (120, 2, 0),
            (420, 2, 0),
        ],
        *[(480, 3, 1, math.nan), (781, 4, 0)],
    ],
    "B": [
        (300, 0, 1, 20.0),
        (360, 1, None),
        (420, 1, 2, 0.0),
        (540, 2, 0),
        (600, 2, 1, 10.0),
    ],
    "C": [
        (301, 0, 1, 200.0),
        (361, 1, 1, 201.0),
        (421, 2, 1),
        (481, 4, 1),
        (541, 2, 0),
    ],
}
FAULTY_PINGS = [
    Ping("Z", to_utc(100), 0.0, 0.0),
    Ping("Z", to_utc(40), None),
    Ping("Z", to_utc(50), 10.0),
]
FAULTY_PINGS += [Ping("Z", 0), Ping("Z", None), Ping(None, to_utc(0))]

N_SLOTS = 96 * 103 * 24
EXPECTED_DRIVE_RESULTS = {
    "passenger_trips": [
        ("A", to_utc(0), LON, lat(0), to_utc(120), LON, lat(2), 3, 2 * STEP_M),
        ("B", to_utc(300), LON, lat(0), to_utc(540), LON, lat(2), 3, 2 * STEP_M),
        ("C", to_utc(301), LON, lat(0), to_utc(541), LON, lat(2), 5, 6 * STEP_M),
    ],
    "origin_destination_matrix": [
        (cell(0, 5), cell(2, 5), 0, 3, 10 * STEP_M / 3, 240_000, 1.0)
    ],
    "vacant_search_times": [(cell(2), 2, 60_000, STEP_M / 2)],
    "concurrent_trips": [(to_utc(0), 3, 2, to_utc(301), 600_000)],
    "detour_trips": [
        ("A", to_utc(0), 2 * STEP_M, 3, 2 * STEP_M, False),
        ("B", to_utc(300), 2 * STEP_M, 3, 2 * STEP_M, False),
        ("C", to_utc(301), 6 * STEP_M, 3, 2 * STEP_M, True),
    ],
    "frequent_routes": [(f"{cell(0)}>{cell(1)}>{cell(2)}", 3, 3)],
    "shareable_trips": [
        ("A", to_utc(0), 1, "B", to_utc(300)),
        ("B", to_utc(300), 2, "C", to_utc(301)),
        ("C", to_utc(301), 1, "B", to_utc(300)),
    ],
    "pickup_dropoff_heat_map": [
        (cell(0), to_utc(0), 3, 0, 0, None),
        (cell(1), to_utc(0), 1, 0, 0, None),
        (cell(2), to_utc(0), 1, 3, 3, 1 / 3),
        (cell(3), to_utc(0), 1, 0, 0, None),
        (cell(4), to_utc(0), 0, 1, 1, 0.0),
        (cell(5), to_utc(0), 0, 0, 1, 0.0),
    ],
    "top_pickup_cells": [
        (0, 1, cell(0, 7), 3, 3),
        *[
            (0, rank, tied_cell, 1, 1)
            for rank, tied_cell in enumerate(
                sorted(cell(stop, 7) for stop in (1, 2, 3)), 2
            )
        ],
    ],
    "pickup_hotspots": [(cell(0, 7), 3, cell(0, 7), 1, 3)],
    # With all drop-offs in one slot, the score reduces to sqrt((n - w) / w).
    "dropoff_hot_spot_scores": [(cell(2), 0, 3, 3, math.sqrt((N_SLOTS - 27) / 27))],
    "taxi_daily_utilisation": [
        ("A", "20240228", 120_000, 360_000, 2 * STEP_M, STEP_M, 0.25),
        ("B", "20240228", 180_000, 60_000, 2 * STEP_M, 0.0, 0.75),
        ("C", "20240228", 240_000, 0, 6 * STEP_M, 0.0, 1.0),
    ],
    "congestion_by_cell": [
        (cell(0), 0, 3, 230 / 3, 20.0, 200.0, 0.1),
        (cell(1), 0, 2, 0.0, 0.0, 0.0, None),
        (cell(2), 0, 2, 20.0, 10.0, 30.0, 1 / 3),
        (cell(4), 0, 1, 30.0, 30.0, 30.0, 1.0),
    ],
    "cell_transitions": [
        (cell(0), cell(1), 3, 3, STEP_M / 60, 1.0),
        (cell(1), cell(2), 3, 3, STEP_M / 80, 1.0),
        (cell(2), cell(3), 1, 1, STEP_M / 60, 0.5),
        (cell(2), cell(4), 1, 1, STEP_M / 30, 0.5),
        (cell(4), cell(2), 1, 1, STEP_M / 30, 1.0),
    ],
    "first_per_key": [
        ("wt3m", 2, "20240228-A", LON, lat(0), to_utc(0)),
        ("wt3q", 1, "20240228-A", LON, lat(5), to_utc(0)),
    ],
    "area_time_search": [
        (1, "A", 2, to_utc(0), to_utc(60)),
        (1, "B", 1, to_utc(300), to_utc(300)),
        (1, "C", 1, to_utc(301), to_utc(301)),
        (2, "A", 1, to_utc(781), to_utc(781)),
        (2, "C", 1, to_utc(481), to_utc(481)),
    ],
    "trajectory_lookup": [
        (1, to_utc(60), 1, LON, lat(1), 1),
        (1, to_utc(120), 2, LON, lat(2), 0),
    ],
    "position_at_time": [
        (1, "exact", LON, lat(1)),
        (2, "interpolated", LON, lat(1.5)),
        (3, "interpolated", LON, lat(2)),
        (4, "unknown", None, None),
        (5, "unknown", None, None),
    ],
    "nearest_vacant_taxis": [
        (1, 1, "B", to_utc(540), 0.0),
        (1, 2, "C", to_utc(541), 0.0),
        (2, 1, "A", to_utc(120), STEP_M),
    ],
    "zone_traffic": [(7, to_utc(0), 9, 4, 3)],
    "zone_visits": [
        (7, "A", to_utc(120), to_utc(480), 3, True),
        (7, "A", to_utc(781), to_utc(781), 1, False),
        (7, "B", to_utc(540), to_utc(600), 2, True),
        (7, "C", to_utc(421), to_utc(541), 3, False),
    ],
    "terminal_health": [
        ("A", 8, 0, 0, 2, 0, 60_000, 1),
        ("B", 5, 0, 0, 0, 0, 60_000, 0),
        ("C", 5, 0, 0, 0, 0, 60_000, 0),
        ("Z", 5, 2, 2, 0, 2, 10_000, 0),
    ],
}


@pytest.fixture(scope="module")
def drives(tmp_path_factory) -> str:
    corners = [(-1, 1.5), (1, 1.5), (1, 4.5), (-1, 4.5)]
    ring = [
        {"lon": LON + lon_offset / 100, "lat": lat(stop)}
        for lon_offset, stop in corners
    ]
    return write_tables(
        tmp_path_factory.mktemp("drives"),
        pings=build_history_rows(
            [
                make_ping(taxi_id, *row)
                for taxi_id, rows in DRIVES_BY_TAXI.items()
                for row in rows
            ]
            + FAULTY_PINGS
        ),
        zones=[(7, "north", "district", ring), (8, "too short", "rank", ring[:2])],
        area_requests=[
            (1, LON, lat(0), LON, lat(1), to_utc(0), to_utc(360)),
            (2, LON, lat(4), LON, lat(5), 0, 2**62),
            (3, LON, lat(1), LON, lat(0), to_utc(0), to_utc(360)),
        ],
        taxi_requests=[
            (1, "A", to_utc(60), to_utc(420)),
            (2, "B", to_utc(480), to_utc(480)),
            (3, "A", to_utc(300), None),
            (4, "A", to_utc(500), to_utc(0)),
            (5, None, to_utc(60), to_utc(420)),
        ],
        point_requests=[
            (1, LON, lat(2), to_utc(541)),
            (2, LON, lat(1), to_utc(240)),
            (3, LON, lat(1), to_utc(241)),
            (4, LON, lat(0), to_utc(240)),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_DRIVE_RESULTS)
def test_drive_reports_match_expected_results(spark, drives, name):
    assert_rows(QUERIES[name](spark, drives), EXPECTED_DRIVE_RESULTS[name])


def test_first_per_window_keeps_earliest_arrival(spark, drives):
    first_seq_by_key = {
        ("m", 0): 2,
        ("m", 1): 3,
        ("m", 2): 5,
        ("m", 5): 9,
        ("m", 6): 10,
        ("m", 7): 6,
    }
    first_seq_by_key |= {
        ("m", 8): 7,
        ("m", 9): 12,
        ("m", 10): 13,
        ("q", 0): 1,
        ("q", 8): 17,
        ("q", 13): 8,
    }
    expected = [
        (f"wt3{cell_suffix}2024022800{minute:02}", seq)
        for (cell_suffix, minute), seq in first_seq_by_key.items()
    ]
    assert_rows(
        QUERIES["first_per_window"](spark, drives).select("row_key", "seq"), expected
    )


def test_resampling_interpolates_only_gaps_up_to_five_minutes(spark, drives):
    taxi_a_rows = [
        (0, 0, 1),
        (1, 1, 1),
        *[(minute, 2, 0) for minute in range(2, 8)],
        (8, 3, 1),
    ]
    taxi_b_rows = [
        (5, 0, 1),
        (6, 1, None),
        (7, 1, 2),
        (8, 1.5, 2),
        (9, 2, 0),
        (10, 2, 1),
    ]
    expected = [
        (taxi_id, to_utc(60 * minute), LON, lat(stop), passenger)
        for taxi_id, rows in (("A", taxi_a_rows), ("B", taxi_b_rows))
        for minute, stop, passenger in rows
    ]
    assert_rows(
        QUERIES["resample_tracks"](spark, drives).filter("taxi_id != 'C'"), expected
    )


def test_cell_pyramid_coarsest_and_finest_levels(spark, drives):
    finest_counts = [(3, 3, 3), (4, 3, 3), (6, 2, 3), (1, 1, 1), (2, 1, 2)]
    expected = [("wt3m", 4, 14, 9, 3, None), ("wt3q", 4, 2, 1, 2, None)]
    expected += [
        (cell(stop, 8), 8, *counts, 1.0) for stop, counts in enumerate(finest_counts)
    ]
    assert_rows(
        QUERIES["cell_pyramid"](spark, drives).filter("cell_length IN (4, 8)"), expected
    )


def test_segment_sizes_for_two_window_durations(spark, drives):
    sizes_df = QUERIES["segment_size_study"](spark, drives)
    coarse_df = sizes_df.filter("cell_length = 4 AND window_minutes IN (5, 30)")
    assert_rows(coarse_df, [(5, 4, 8, 2.25, 4, 4, 11), (30, 4, 5, 3.6, 6, 6, 18)])


def test_change_order_audit_classifies_errors_from_late_pings(spark, tmp_path):
    pings = [
        make_ping("T", offset_s, 0, passenger)
        for offset_s, passenger in [(2, 1), (1, 1), (3, 1)]
    ]
    pings += [
        make_ping("U", 2, 0, 3),
        make_ping("U", 1, 0, 1),
        make_ping("U", 3, 0, None),
    ]
    assert_rows(
        QUERIES["change_order_audit"](
            spark, write_tables(tmp_path, pings=build_history_rows(pings))
        ),
        [
            (1, "T", to_utc(2), 1, 0, "invented"),
            (2, "T", to_utc(1), 0, 1, "hidden"),
            (4, "U", to_utc(2), 3, 2, "altered"),
            (5, "U", to_utc(1), -2, 1, "altered"),
        ],
    )


def test_feed_health_uses_lower_median_and_counts_duplicates_across_windows(
    spark, tmp_path
):
    valid_line = make_ping("T", 0, 0, 0).line()
    out_of_bounds_line = Ping("U", to_utc(0), 10.0).line()
    arrivals = [
        (120, valid_line),
        (121, out_of_bounds_line),
        (122, "garbage"),
        (1800, valid_line),
        (3600, None),
    ]
    messages = [
        (
            seq,
            datetime.fromtimestamp(to_utc(offset_s) / SECOND, timezone.utc),
            None,
            line,
        )
        for seq, (offset_s, line) in enumerate(arrivals)
    ]
    assert_rows(
        QUERIES["feed_health"](spark, write_tables(tmp_path, ping_messages=messages)),
        [
            (to_utc(0), 3, 1, 0, 1, 2, 1, 120_000),
            (to_utc(1800), 1, 0, 1, 1, 1, 1, 1_800_000),
            (to_utc(3600), 1, 1, 0, 0, 0, 0, None),
        ],
    )


FEED = """\
T1,2019-05-31 08:00:00,114.36,30.52,90,20,0,x
T1,2019-05-31 08:00:30,114.361,30.521,90,0,1,x
T1,2019-05-31 08:29:59,114.362,30.522,45,30,1,x
T1,2019-05-31 08:30:00,114.363,30.523,0,30,1,x
T1,2019-05-31 08:40:00,114.36,30.6,0,0,0,x
T2,2019-05-31 08:00:10,114.36,30.52,180,10,1,x
T2,2019-05-31 08:00:10,114.36,30.52,180,11,1,x
T2,2019-05-31 08:50:00,114.36,31.0,0,60,0,x
T2,2019-05-31 09:30:00,114.3509,30.52,180,40,0,x
T3,2019-05-31 23:59:59,113.8499,30.3071,0,5,0,x
T3,2019-06-01 00:00:00,113.85,30.3072,0,5,1,x
T4,2019-05-31 08:00:00,0,0,0,0,1,x""".splitlines()
UTC, SHIFTED = 1559289600000, 1559260800000
PAYLOAD = "T1,2019-05-31 08:00:00,114.36,30.52,90.0,20.0,0,"
CODE = "20240228000000wt3m"


@pytest.fixture(scope="module")
def feed(tmp_path_factory) -> str:
    def to_point_structs(*pings: Ping) -> list[dict]:
        return [dict(zip(schemas.PING_COLUMNS, ping.fields())) for ping in pings]

    inconsistent_pings = [
        make_ping("T", 9, 0, 0),
        make_ping("U", 5, 1, 0),
        make_ping("T", 5, 2, 0),
        make_ping("T", 1800, 5, 0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("feed"),
        ping_messages=[(seq, None, None, line) for seq, line in enumerate(FEED, 1)],
        archived_points=[
            (1, f"wt3md7fr{UTC}", "T1", None),
            *[(2, f"wt3md7fr{UTC}", "T1", f"{PAYLOAD}{UTC}")] * 2,
            (3, f"wt3md7fr{UTC}", "T2", f"{PAYLOAD}{UTC}"),
            (4, f"wt3md7fr{SHIFTED}", "T1", f"{PAYLOAD}{SHIFTED}"),
            (5, "wt", "T1", "T1,cut off"),
        ],
        stored_segments=[
            (1, CODE, "T", to_point_structs(make_ping("T", 1, 0, 0))),
            (2, CODE, "T", to_point_structs(*inconsistent_pings, Ping("T", 0))),
            (
                3,
                "20240228003000wt3q",
                "T",
                to_point_structs(make_ping("T", 1800, 6, 0)),
            ),
            (4, CODE, "U", None),
        ],
    )


def test_point_archive_from_sample_feed(spark, feed):
    for name in ("point_table", "point_archive_stream"):
        rows = collect_sorted_tuples(
            QUERIES[name](spark, feed), "seq", "row_key", "qualifier", "payload"
        )
        assert [seq for seq, *_ in rows] == [1, 2, 3, 4, 5, 7, 8]
        assert rows[0] == (1, f"wt3md7fr{UTC}", "T1", f"{PAYLOAD}{UTC}")


def test_segments_and_late_data_from_sample_feed(spark, feed):
    on_time_rows = [("080000wt3m", "T1", seq) for seq in (1, 2, 3)]
    on_time_rows += [
        ("083000wt3m", "T1", 4),
        ("083000wt3q", "T1", 5),
        ("083000wt92", "T2", 8),
    ]
    late_rows = [("080000wt3m", "T2", 6), ("080000wt3m", "T2", 7)]
    for name, expected in (
        ("segments", on_time_rows + late_rows),
        ("segments_stream", on_time_rows),
    ):
        points_df = QUERIES[name](spark, feed).selectExpr(
            "substr(code, 9)", "taxi_id", "seq"
        )
        assert_rows(points_df, expected)
    expected_with_drops = [(delay_s, 8, 2, 2, 1, 1) for delay_s in (0, 30, 120, 600)]
    assert_rows(
        QUERIES["lateness_study"](spark, feed),
        [*expected_with_drops, (3600, 8, 0, 0, 0, 0)],
    )


def test_occupancy_changes_from_sample_feed(spark, feed):
    changes = collect_sorted_tuples(
        QUERIES["occupancy_changes_stream"](spark, feed), "seq", "delta", "document"
    )
    assert [row[:2] for row in changes] == [(2, 1), (5, -1), (6, 1), (9, -1), (11, 1)]
    assert changes[0][2] == '{"time":"1559289630000","location":"30.521,114.361"}'


def test_trajectories_and_index_from_sample_feed(spark, feed):
    seqs_by_row_key = {}
    for row_key, seq in collect_sorted_tuples(
        QUERIES["trajectory_index_stream"](spark, feed), "row_key", "seq"
    ):
        seqs_by_row_key.setdefault(row_key, []).append(seq)
    daily_trajectories = {
        row_key: seqs
        for row_key, seqs in seqs_by_row_key.items()
        if row_key.startswith("2019")
    }
    assert daily_trajectories == {
        "20190531-T1": [1, 2, 3, 4, 5],
        "20190531-T2": [7, 9],
        "20190531-T3": [10],
        "20190601-T3": [11],
    }
    assert (
        seqs_by_row_key["wt3m201905310800"] == [1, 2, 7]
        and sum(map(len, seqs_by_row_key.values())) == 18
    )


EXPECTED_STORE_RESULTS = {
    "reset_and_rebuild": [
        ("point_archive", True, 4, 0, 7),
        ("segments", True, 3, 0, 5),
        ("cell_minute", True, 0, 0, 9),
        ("daily", False, 0, 0, 9),
    ],
    "store_compaction": [
        ("archived_points", "wt", 1, 1, 1, 5),
        ("archived_points", "wt3m", 5, 4, 3, 2),
        ("stored_segments", "wt3m", 3, 3, 2, 2),
        ("stored_segments", "wt3q", 1, 1, 1, 3),
    ],
    "archive_migration": [
        ("wt", "T1", "bad_payload", *[None] * 8),
        *[
            (
                f"wt3md7fr{utc}",
                taxi_id,
                status,
                "T1",
                114.36,
                30.52,
                90,
                20,
                0,
                UTC,
                f"wt3md7fr{UTC}",
            )
            for utc, taxi_id, status in [
                (UTC, "T1", "ok"),
                (UTC, "T2", "bad_key"),
                (SHIFTED, "T1", "time_shifted"),
            ]
        ],
    ],
    "segments_to_trajectories": [
        ("20240228-T", to_utc(5), 1, LON, lat(2), 30.0, CODE),
        ("20240228-T", to_utc(9), 2, LON, lat(0), 30.0, CODE),
        ("20240228-T", to_utc(1800), 3, LON, lat(6), 30.0, "20240228003000wt3q"),
    ],
    "segment_audit": [
        (CODE, "T", 5, 1, 1, 1, 1, 1, 1),
        (CODE, "U", 0, 0, 0, 0, 0, 0, 0),
        ("20240228003000wt3q", "T", 1, 0, 0, 0, 0, 0, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_STORE_RESULTS)
def test_store_jobs_match_expected_results(spark, feed, name):
    assert_rows(QUERIES[name](spark, feed), EXPECTED_STORE_RESULTS[name])
