"""Synthetic pings, raw messages and store exports for tests, many deliberately malformed."""

import math
import random
import struct
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from support import encode_geohash_by_bisection, create_df, time_text

from cabtrail import schemas

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
MIDNIGHT = int(datetime(2024, 2, 28, tzinfo=timezone.utc).timestamp()) * SECOND
LON, LAT = 114.36, 30.55
BLOCK_M = 450

BAD_LINES = {
    None: "bad_arity",
    "": "bad_arity",
    "garbage": "bad_arity",
    "T1,2019-05-31 08:00:00,114.36,30.52,90,20,0": "bad_arity",
    "T1,2019-05-31 08:00:00,114.36,30.52,90,20,0,": "bad_arity",
    "T1,2019-05-31 08:00:00,114.36,30.52,90,20,0,x,y": "bad_arity",
    "T1,2019-05-31 08:00:00,114.36,30.52,90,20,0,x,\n": "bad_arity",
    '"T,1",2019-05-31 08:00:00,114.36,30.52,90,20,0,x': "bad_arity",
    "T1,oops,abc,30.52,90,20,1,x": "bad_lon",
    "T1,2019-05-31 08:00:00,114.36d,30.52,90,20,1,x": "bad_lon",
    "T1,2019-05-31 08:00:00,114.36\n,30.52,90,20,1,x": "bad_lon",
    "T1,2019-05-31 08:00:00,114.36,0x1p3,90,20,1,x": "bad_lat",
    "T1,2019-05-31 08:00:00,114.36,３０.５,90,20,1,x": "bad_lat",
    "T1,2019-05-31 08:00:00,114.36,30.52,nan,20,1,x": "bad_direction",
    "T1,2019-05-31 08:00:00,114.36,30.52,\t90,20,1,x": "bad_direction",
    "T1,2019-05-31 08:00:00,114.36,30.52,90,,1,x": "bad_speed",
    "T1,2019-05-31 08:00:00,114.36,30.52,90,+Infinity,1,x": "bad_speed",
    "T1,2019-05-31 08:00:00,114.36,30.52,90,20,1.0,x": "bad_passenger",
    "T1,2019-05-31 08:00:00,114.36,30.52,90,20, 1,x": "bad_passenger",
    "T1,2019-05-31 08:00:00,114.36,30.52,90,20,2147483648,x": "bad_passenger",
    "T1,oops,114.36,95,90,20,1,x": "bad_time",
    "T1,2019-02-30 08:00:00,114.36,30.52,90,20,1,x": "bad_time",
    "T1,2019-05-31 24:00:00,114.36,30.52,90,20,1,x": "bad_time",
    "T1,2019-05-31 08:00:60,114.36,30.52,90,20,1,x": "bad_time",
    "T1,2019-5-31 8:0:0,114.36,30.52,90,20,1,x": "bad_time",
    "T1,2019-05-31 08:00:00,114.36,95,90,20,1,x": "bad_coordinate",
    "T1,2019-05-31 08:00:00,NaN,30.52,90,20,1,x": "bad_coordinate",
}


class Ping(NamedTuple):
    """A GPS ping with defaults for every field except the taxi ID and timestamp."""

    taxi_id: str | None
    utc: int | None
    lon: float | None = LON
    lat: float | None = LAT
    passenger: int | None = 0
    speed: float | None = 30.0
    direction: float | None = 90.0

    def fields(self) -> tuple:
        """Return the ping's column values in schema order."""
        formatted_time = None if self.utc is None else time_text(self.utc)
        readings = self.lon, self.lat, self.direction, self.speed, self.passenger
        return self.taxi_id, formatted_time, *readings, self.utc

    def line(self) -> str:
        """Serialize the ping in the comma-separated format sent by taxi terminals."""
        return (
            ",".join(map(str, self.fields()))
            .replace("nan", "NaN")
            .replace("inf", "Infinity")
        )


def place(east_m: float, north_m: float) -> tuple[float, float]:
    """Convert a planar offset in metres from the default position to (lon, lat)."""
    return LON + east_m / 95_700, LAT + north_m / 111_200


def create_pings_df(pings) -> DataFrame:
    """Create a ping history DataFrame, using input order as arrival order."""
    return create_df(
        [(seq, *ping.fields()) for seq, ping in enumerate(pings, 1)], schemas.PINGS
    )


def create_messages_df(messages) -> DataFrame:
    """Create a feed DataFrame from pings or raw lines, using input order as arrival order."""
    lines = [
        message.line() if isinstance(message, Ping) else message for message in messages
    ]
    return create_df(enumerate(lines, 1), schemas.FEED)


def encode_avro_long(value: int) -> bytes:
    """Encode an integer as an Avro long (zigzag varint)."""
    remaining = (value << 1) ^ (value >> 63)
    encoded = b""
    while remaining > 127:
        remaining, encoded = remaining >> 7, encoded + bytes([remaining & 127 | 128])
    return encoded + bytes([remaining])


def encode_avro_point(traj_id: bytes, lon: float, lat: float, utc: int) -> bytes:
    """Encode a simple point record in Avro binary format."""
    return (
        encode_avro_long(len(traj_id))
        + traj_id
        + struct.pack("<dd", lon, lat)
        + encode_avro_long(utc)
    )


def generate_grid_drive(
    taxi_id: str,
    rng: random.Random,
    start_utc: int,
    n_pings: int = 80,
    n_blocks: int = 12,
) -> list[Ping]:
    """Generate a noisy GPS trajectory on a square street grid with ``BLOCK_M`` spacing."""
    corner = complex(rng.randint(0, n_blocks), rng.randint(0, n_blocks))
    heading, offset_m, pings = 0, BLOCK_M, []
    for index in range(n_pings):
        while offset_m >= BLOCK_M:
            corner, offset_m = corner + heading, offset_m - BLOCK_M
            valid_headings = [
                candidate
                for candidate in (1, -1, 1j, -1j, heading, heading)
                if candidate != -heading
                and 0 <= (corner + candidate).real <= n_blocks
                and 0 <= (corner + candidate).imag <= n_blocks
            ]
            heading = rng.choice(valid_headings)
        position = (
            corner * BLOCK_M
            + heading * offset_m
            + complex(rng.gauss(0, 5), rng.gauss(0, 5))
        )
        direction = (
            math.degrees(math.atan2(heading.real, heading.imag)) + rng.gauss(0, 4)
        ) % 360
        speed = rng.uniform(25, 40)
        utc = start_utc + index * 20 * SECOND
        pings.append(
            Ping(
                taxi_id, utc, *place(position.real, position.imag), 0, speed, direction
            )
        )
        offset_m += 20 * speed / 3.6
    return pings


def generate_faulty_fleet(seed: int, n_steps: int = 220) -> list[Ping]:
    """Generate pings for a small fleet around midnight, covering every fault type.

    The data is skewed: one taxi ID accounts for over a third of the pings.
    """
    rng = random.Random(seed)
    faults = [
        {"passenger": None},
        {"passenger": 2**31 - 1},
        {"passenger": -(2**31)},
        {"taxi_id": None},
        {"utc": None},
        {"utc": 0},
        {"utc": MIDNIGHT - 7_000 * DAY},
        {"lon": math.nan},
        {"lat": None},
        {"lon": 0.0, "lat": 0.0},
        {"lon": 113.8499, "lat": 30.8692, "passenger": 0},
        {"lon": 114.3509},
        {"lat": 30.5859375},
        {"lat": 30.585937499999996},
        {"lat": 31.0},
        {"speed": math.nan},
        {"speed": math.inf, "direction": 511.0},
        {"speed": 1e7, "direction": 1e-4},
        {"speed": None, "direction": None},
    ]
    intervals_ms = [15_000, 20_001, 30_000, 30_000, 60_000] * 6 + [
        300_000,
        300_001,
        30 * MINUTE,
    ]
    arrivals = []
    for taxi_id in ["0000000"] * 6 + [
        "",
        " A",
        "A",
        "a",
        "A-1",
        "A-2",
        "车7",
        "Ａ",
        "\U0001f695",
    ]:
        utc, east, north, passenger, sigma_m = (
            MIDNIGHT - 75 * MINUTE,
            0.0,
            0.0,
            rng.randint(0, 1),
            0,
        )
        for _ in range(n_steps):
            utc += rng.choice(intervals_ms)
            sigma_m = rng.choice([15, 60, 400]) if rng.random() < 0.1 else sigma_m
            east = 0.9 * east + rng.gauss(0, sigma_m)
            north = 0.9 * north + rng.gauss(0, sigma_m)
            passenger = (
                rng.choice([0, 0, 0, 1, 1, 2, -1]) if rng.random() < 0.25 else passenger
            )
            ping = Ping(
                taxi_id, utc, *place(east, north), passenger, float(rng.randint(0, 60))
            )
            copies = [ping] * rng.choice([1] * 20 + [2, 5])
            if rng.random() < 0.1:
                copies.append(ping._replace(**rng.choice(faults)))
            delays = [0] * 15 + [2 * MINUTE, HOUR]
            arrivals += [
                (utc + rng.choice(delays) + rng.random(), copy) for copy in copies
            ]
    return [ping for _, ping in sorted(arrivals, key=lambda arrival: arrival[0])]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table. Negative IDs avoid collisions with shared data."""
    fleet = generate_faulty_fleet(seed=1)
    lines = [*BAD_LINES, *[ping.line() for ping in fleet]]
    rng = random.Random(2)

    def add_negative_ids(rows) -> list[tuple]:
        return [(row_id, *row) for row_id, row in enumerate(rows, -len(rows))]

    def sample_arrival_time() -> datetime:
        return datetime.fromtimestamp(
            MIDNIGHT / SECOND + rng.uniform(-4e3, 4e3), timezone.utc
        )

    tables = {
        "pings": add_negative_ids(
            [ping.fields() for ping in [*fleet, Ping("A,B", MIDNIGHT)]]
        ),
        "ping_messages": add_negative_ids(
            [(sample_arrival_time(), None, line) for line in lines]
        ),
        "archived_points": 2 * add_negative_ids(_build_archive_writes(fleet)),
        "stored_segments": 2 * add_negative_ids(_build_segment_writes(fleet)),
        "index_cells": 2
        * add_negative_ids([("wt", "q", None), ("wt", "q", b""), ("", "", b"\x01")]),
        "zones": add_negative_ids(
            [("odd", "rank", ring) for ring in _build_polygon_rings()]
        ),
        "area_requests": add_negative_ids(_build_area_requests()),
        "point_requests": add_negative_ids(_build_point_requests(fleet)),
        "taxi_requests": add_negative_ids(_build_taxi_requests(fleet)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _filter_valid_pings(fleet: list[Ping]) -> list[Ping]:
    return [ping for ping in fleet if None not in ping and ping.utc and ping.lon > 0]


def _build_archive_writes(fleet: list[Ping]) -> list[tuple]:
    writes = [
        ("", "", None),
        ("short", "A", "A,2024"),
        ("wt3md7fr" + "9" * 19, "A", None),
    ]
    for index, ping in enumerate(_filter_valid_pings(fleet)[:40]):
        key = encode_geohash_by_bisection(ping.lon, ping.lat, 8) + str(ping.utc)
        payloads = [
            None,
            ping.line()[:30],
            ping._replace(taxi_id="other").line(),
            ping.line(),
        ]
        writes += [
            (key, ping.taxi_id, payload) for payload in payloads[: index % 4 + 1]
        ]
    return writes


def _build_segment_writes(fleet: list[Ping]) -> list[tuple]:
    columns = (*schemas.PING_COLUMNS, "cell_id")
    points = [
        dict(zip(columns, (*p.fields(), "wt3m")))
        for p in fleet
        if p.taxi_id in ("A", None)
    ]
    segment_key = time_text(MIDNIGHT - HOUR, "%Y%m%d%H%M%S") + "wt3m"
    return [
        (segment_key, "A", points[:3]),
        (segment_key, "A", [None, *points, *points[:5], None]),
        (segment_key, "a", points[:3]),
        (segment_key, "a", None),
        (segment_key, "", []),
        ("x", "A", points[:2]),
        ("", "A", points[1:9]),
    ]


def _build_polygon_rings() -> list:
    def build_ring(*vertices) -> list[dict]:
        return [dict(zip(("lon", "lat"), place(*vertex))) for vertex in vertices]

    star_vertices = [
        (
            (900 if i % 2 else 150) * math.cos(i / 10),
            (900 if i % 2 else 150) * math.sin(i / 10) + 1,
        )
        for i in range(62)
    ]
    return [
        None,
        [],
        build_ring((0, 0), (500, 500)),
        build_ring((-700, -600), (800, 700), (800, -650), (-700, 710)),
        build_ring((-1, -1), (-1, 300), (300, 300), (300, -1), (-1, -1)),
        build_ring(*star_vertices),
        [*build_ring((-900, -900), (900, -900), (0, 900)), None],
        [*build_ring((-900, -900), (900, -900)), {"lon": math.nan, "lat": 31.0}],
        [
            {"lon": -179.0, "lat": -89.0},
            {"lon": 179.0, "lat": -89.0},
            {"lon": 150.0, "lat": 89.0},
        ],
    ]


def _build_area_requests() -> list[tuple]:
    bbox = LON - 0.003, LAT - 0.003, LON + 0.003, LAT + 0.003
    return [
        (-math.inf, -math.inf, math.inf, math.inf, -(2**63), 2**63 - 1),
        (LON, LAT, LON, LAT, MIDNIGHT - 30 * DAY, MIDNIGHT),
        (113.0, 30.8692, 113.8499, 31.0, MIDNIGHT - DAY, MIDNIGHT + DAY),
        (*bbox, MIDNIGHT - HOUR, MIDNIGHT),
        (*bbox, MIDNIGHT, MIDNIGHT),
        (*bbox, MIDNIGHT, None),
        (*bbox[:3], math.nan, 0, MIDNIGHT),
        (math.nan, *bbox[1:], 0, MIDNIGHT),
        (115.0, 31.0, 114.0, 30.0, 0, MIDNIGHT),
    ]


def _build_point_requests(fleet: list[Ping]) -> list[tuple]:
    requests = [
        (LAT, LON, MIDNIGHT),
        (math.nan, LAT, 1),
        (LON, LAT, None),
        (LON, LAT, 2**62),
    ]
    for ping in _filter_valid_pings(fleet)[::60]:
        requests += [
            (ping.lon, ping.lat, ping.utc + age) for age in (-1, 0, 120_000, 120_001)
        ]
    return requests


def _build_taxi_requests(fleet: list[Ping]) -> list[tuple]:
    requests = [
        ("0000000", -(2**62), 2**63 - 1),
        ("A", MIDNIGHT, MIDNIGHT - 1),
        ("A", MIDNIGHT, None),
        ("A", None, MIDNIGHT),
        (None, 0, MIDNIGHT),
        ("nobody", 0, MIDNIGHT),
    ]
    for ping in _filter_valid_pings(fleet)[::40]:
        requests += [
            (ping.taxi_id, ping.utc + lag, ping.utc + 30 * MINUTE) for lag in (-1, 0, 1)
        ]
    return requests
