"""DuckDB reference SQL for the export queries."""

from cabtrail.plans.inputs_sql import (
    CITY,
    LOCATION,
    PAYLOAD,
    TRAJ_ID,
    cell,
    latest_entries,
    with_delta,
)
from cabtrail.schemas import PING_COLUMNS

_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in PING_COLUMNS)
_HAS_NULL = " OR ".join(f"p.{name} IS NULL" for name in (*PING_COLUMNS, "cell_id"))
_COMPLETE_SEGMENTS = f"""(
    SELECT * FROM {latest_entries("stored_segments", "code, taxi_id")}
    WHERE len(list_filter(points, lambda p: {_HAS_NULL})) = 0)"""

POINT_DOCUMENTS = (
    f'WITH {CITY} SELECT utc::VARCHAR AS "time", {LOCATION} AS location FROM city'
)

CHANGE_DOCUMENTS = f"""
    WITH {CITY}
    SELECT utc::VARCHAR AS "time", {LOCATION} AS location FROM {with_delta("city")}
    WHERE delta != 0"""

CSV_EXPORT = rf"""
    SELECT {PAYLOAD} AS line FROM pings
    WHERE {_IS_COMPLETE} AND NOT regexp_matches(taxi_id || time_text, '[,\r\n]')"""

AVRO_EXPORT_POINTS = f"""
    WITH {CITY}
    SELECT 'pings' AS dataset, taxi_id AS record_id, time_text, lon, lat, direction, speed,
        passenger, utc, {cell(4)} AS cell_id
    FROM city WHERE {_IS_COMPLETE}
    UNION ALL BY NAME
    SELECT 'simple_points' AS dataset, {TRAJ_ID} AS record_id, lon, lat, utc
    FROM city WHERE {_IS_COMPLETE}"""

AVRO_EXPORT_SEGMENTS = f"""
    SELECT code, taxi_id, place::INTEGER AS pos, p.taxi_id AS point_taxi_id, p.time_text, p.lon,
        p.lat, p.direction, p.speed, p.passenger, p.utc, p.cell_id
    FROM (SELECT *, unnest(points) AS p, generate_subscripts(points, 1) AS place
          FROM {_COMPLETE_SEGMENTS})"""

AVRO_EXPORT = f"""
    SELECT dataset, count(*) AS n_records, count(*) AS n_points, min(utc) AS first_utc,
        max(utc) AS last_utc
    FROM ({AVRO_EXPORT_POINTS}) GROUP BY ALL
    UNION ALL
    SELECT 'segments', (SELECT count(*) FROM {_COMPLETE_SEGMENTS}) AS n, count(*), min(utc),
        max(utc)
    FROM ({AVRO_EXPORT_SEGMENTS}) HAVING n > 0"""
