"""Schema definitions for the input tables and derived records."""

PING_COLUMNS = (
    "taxi_id",
    "time_text",
    "lon",
    "lat",
    "direction",
    "speed",
    "passenger",
    "utc",
)
PING_FIELDS = (
    "taxi_id STRING, time_text STRING, lon DOUBLE, lat DOUBLE, direction DOUBLE, speed DOUBLE, "
    "passenger INT, utc BIGINT"
)
SIMPLE_POINT_FIELDS = "traj_id STRING, lon DOUBLE, lat DOUBLE, utc BIGINT"

PINGS = f"seq BIGINT, {PING_FIELDS}"
FEED = "seq BIGINT, line STRING"

TABLES = {
    "ping_messages": "seq BIGINT, received_at TIMESTAMP, msg_key STRING, line STRING",
    "pings": PINGS,
    "archived_points": "write_seq BIGINT, row_key STRING, qualifier STRING, payload STRING",
    "stored_segments": (
        "write_seq BIGINT, code STRING, taxi_id STRING, "
        f"points ARRAY<STRUCT<{PING_FIELDS}, cell_id STRING>>"
    ),
    "index_cells": "write_seq BIGINT, row_key STRING, qualifier STRING, datum BINARY",
    "zones": (
        "zone_id BIGINT, zone_name STRING, kind STRING, ring ARRAY<STRUCT<lon DOUBLE, lat DOUBLE>>"
    ),
    "area_requests": (
        "request_id BIGINT, min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE, "
        "from_utc BIGINT, to_utc BIGINT"
    ),
    "point_requests": "request_id BIGINT, lon DOUBLE, lat DOUBLE, utc BIGINT",
    "taxi_requests": "request_id BIGINT, taxi_id STRING, from_utc BIGINT, to_utc BIGINT",
}
