"""Tests for the geohash, time, distance and formatting functions."""

import math
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up import Ping, create_pings_df
from support import encode_geohash_by_bisection, create_df, haversine

from cabtrail.functions import clock, geohash, text
from cabtrail.functions.geo import CITY_BBOX, STRIP_BBOX, distance_m

POSITION_SCHEMA = "lon DOUBLE, lat DOUBLE"


def values(rows, schema, column) -> list:
    return [row[0] for row in create_df(rows, schema).select(column).collect()]


def floats_near_cell_boundary(limit: int):
    boundaries = st.builds(
        lambda bits, fraction: math.floor(fraction * 2**bits) * limit / 2**bits,
        st.integers(0, 29),
        st.floats(-1, 1),
    )
    return (
        st.builds(math.nextafter, boundaries, st.sampled_from([-limit, limit]))
        | boundaries
    )


def test_known_geohashes():
    cases = {
        (10.40744, 57.64911): "u4pruydq",
        (-5.6, 42.6): "ezs42e44",
        (0.0, 0.0): "s0000000",
        (180.0, 90.0): "zzzzzzzz",
        (-180.0, -90.0): "00000000",
        (114.2578125, 30.5859375): "wt3q0000",
        (114.36, 30.585937499999996): "wt3mfrfr",
        (-5e-324, -1e-20): "7zzzzzzz",
        (180.00001, 0.0): None,
        (0.0, -math.inf): None,
        (math.nan, 0.0): None,
        (0.0, None): None,
    }
    assert values(cases, POSITION_SCHEMA, geohash.cell(8)) == list(cases.values())


@settings(max_examples=30, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            floats_near_cell_boundary(180) | st.floats(-180, 180),
            floats_near_cell_boundary(90) | st.floats(-90, 90),
        ),
        min_size=20,
    ),
    st.integers(1, 12),
)
def test_geohash_matches_bisection_reference(positions, length):
    expected = [encode_geohash_by_bisection(lon, lat, length) for lon, lat in positions]
    assert values(positions, POSITION_SCHEMA, geohash.cell(length)) == expected


@pytest.mark.parametrize("length", [1, 6, 7, 12])
def test_cell_centre_is_within_half_a_cell_of_its_points(length):
    rng = random.Random(length)
    positions = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(50)]
    cells_df = create_df(positions, POSITION_SCHEMA).select(
        geohash.cell(length).alias("name")
    )
    width, height = geohash.cell_size(length)
    centres = cells_df.select(*geohash.cell_centre(length, "name")).collect()
    for (lon, lat), (centre_lon, centre_lat) in zip(positions, centres):
        assert (
            abs(lon - centre_lon) <= width / 2 and abs(lat - centre_lat) <= height / 2
        )


@pytest.mark.parametrize("length", [0, 13])
def test_invalid_geohash_length_raises(length):
    with pytest.raises(ValueError):
        geohash.cell(length)


def test_only_city_bbox_is_inclusive_and_strip_bbox_has_no_northern_bound():
    positions = [
        (113.8499, 30.3071),
        (114.3509, 30.52),
        (114.36, 89.0),
        (114.36, math.nan),
    ]
    assert values(positions, POSITION_SCHEMA, CITY_BBOX.contains()) == [
        True,
        True,
        False,
        False,
    ]
    assert values(positions, POSITION_SCHEMA, STRIP_BBOX.contains()) == [
        False,
        False,
        True,
        False,
    ]


def test_distance_matches_haversine_and_reach_degrees_covers_radius():
    endpoints = [(114.0, 30.5, 114.3, 30.7), (114.0, 30.5, 114.0, 30.5)]
    distances = values(
        endpoints, f"a_lon DOUBLE, a_lat DOUBLE, {POSITION_SCHEMA}", distance_m("a_")
    )
    assert distances == pytest.approx([haversine(*pair) for pair in endpoints])
    lon_delta, lat_delta = CITY_BBOX.reach_degrees(500)
    assert (
        500
        < haversine(114, CITY_BBOX.max_lat, 114 + lon_delta, CITY_BBOX.max_lat)
        < 501
    )
    assert 500 < haversine(114, 30.5, 114, 30.5 + lat_delta) < 501


def test_timestamps_are_parsed_and_formatted_in_given_time_zone():
    local_times = [("2019-05-31 08:00:00",), ("1969-12-31 23:59:59",)]
    assert values(local_times, "t STRING", clock.parse_time("t")) == [
        1559289600000,
        -1000,
    ]
    assert values(
        local_times[:1], "t STRING", clock.parse_time("t", "Asia/Shanghai")
    ) == [1559260800000]
    epoch_millis = [(1559318401000,), (-1,), (2**63 - 1,)]
    formatted = values(epoch_millis, "utc BIGINT", clock.format_timestamp())
    assert formatted == ["20190531160001", "19691231235959", None]
    local_minute = clock.minute_label(zone="Asia/Shanghai")
    assert values(epoch_millis[:1], "utc BIGINT", local_minute) == ["201906010000"]


def test_timestamp_in_session_time_zone_dst_gap_is_preserved():
    dst_gap_df = create_df([("2024-03-10 02:30:00",)], "t STRING")
    parsed_df = dst_gap_df.select(clock.parse_time("t").alias("utc"))
    assert parsed_df.select(clock.format_timestamp()).first()[0] == "20240310023000"


def test_format_double_uses_decimal_or_scientific_notation():
    cases = {
        90.0: "90.0",
        -114.36: "-114.36",
        0.001: "0.001",
        9999999.5: "9999999.5",
        1e7: "1.0E7",
        -1e-4: "-1.0E-4",
        1.05e-10: "1.05E-10",
        2e23: "2.0E23",
        1e100: "1.0E100",
        math.nan: "NaN",
        -math.inf: "-Infinity",
    }
    assert values(zip(cases), "x DOUBLE", text.format_double("x")) == list(
        cases.values()
    )


def test_format_double_uses_shortest_round_trip_representation():
    rng = random.Random(0)
    numbers = [10 ** rng.uniform(-30, 30) for _ in range(2_000)]
    for number, formatted in zip(
        numbers, values(zip(numbers), "x DOUBLE", text.format_double("x"))
    ):
        digit_counts = [
            len(Decimal(s).normalize().as_tuple().digits)
            for s in (formatted, repr(number))
        ]
        assert float(formatted) == number and digit_counts[0] == digit_counts[1]


def test_ping_key_payload_and_document_formats():
    ping_df = create_pings_df([Ping("T-1", 1559289600000, 114.36, 30.52, speed=20.0)])
    columns = text.archive_key(), text.trajectory_id(), text.payload(), text.document()
    assert tuple(ping_df.select(*columns).first()) == (
        "wt3md7fr1559289600000",
        "20190531-T-1",
        "T-1,2019-05-31 08:00:00,114.36,30.52,90.0,20.0,0,1559289600000",
        '{"time":"1559289600000","location":"30.52,114.36"}',
    )
