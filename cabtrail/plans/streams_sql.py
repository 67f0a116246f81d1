"""DuckDB SQL for the expected output of the streaming jobs after processing the full feed."""

from cabtrail.plans.inputs_sql import (
    FEED,
    IN_STRIP,
    LOCATION,
    SEGMENT_CODE,
    TRAJ_ID,
    cell,
    floor_to,
    haversine_m,
    with_delta,
)
from cabtrail.plans.places_sql import zone_membership_cte
from cabtrail.plans.stores_sql import CELL_MINUTE_TABLE, POINT_TABLE


def _closed_window_ctes(window_ms: int) -> str:
    """Build CTEs selecting ``strip_feed`` pings in windows closed by the watermark.

    The feed is modelled as two micro-batches, split at the midpoint of ``seq``.
    """
    closes_at = f"{floor_to('utc', window_ms)} + {window_ms} + 120000"
    return f"""{FEED},
    middle AS (SELECT min(seq) + (max(seq) - min(seq)) // 2 AS cut FROM ping_messages),
    fronts AS (
        SELECT cut, max(utc) FILTER (seq <= cut) AS midway, max(utc) AS final
        FROM valid, middle GROUP BY cut),
    released AS (
        SELECT strip_feed.* FROM strip_feed, fronts
        WHERE final >= {closes_at} AND (seq > cut AND midway >= {closes_at}) IS NOT TRUE)"""


PING_SOURCE = "SELECT seq, line FROM ping_messages"

POINT_ARCHIVE_STREAM = POINT_TABLE

SEGMENTS_STREAM = f"""
    WITH {FEED},
    clocked AS (
        SELECT *, {floor_to("utc")} + 1920000 AS closes_at, max(utc) OVER () AS final,
            max(utc) OVER (ORDER BY seq) AS front
        FROM valid)
    SELECT {SEGMENT_CODE} AS code, taxi_id,
        (row_number() OVER (PARTITION BY code, taxi_id ORDER BY seq))::INTEGER AS pos,
        seq, utc, lon, lat, passenger
    FROM clocked WHERE {IN_STRIP} AND front < closes_at AND final >= closes_at"""

STREAM_OCCUPANCY_DELTA = f"""
    WITH {FEED} SELECT seq, taxi_id, utc, lat, lon, delta FROM {with_delta("city_feed")}"""

OCCUPANCY_CHANGES_STREAM = f"""
    SELECT *, '{{"time":"' || utc || '","location":"' || {LOCATION} || '"}}' AS document
    FROM ({STREAM_OCCUPANCY_DELTA}) WHERE delta != 0"""

TRAJECTORY_INDEX_STREAM = f"""
    (WITH {FEED}
    SELECT 'daily' AS target, {TRAJ_ID} AS row_key, utc::VARCHAR AS qualifier, row_key AS traj_id,
        lon, lat, utc, seq
    FROM city_feed QUALIFY row_number() OVER (PARTITION BY taxi_id, utc ORDER BY seq DESC) = 1)
    UNION ALL SELECT 'cell_minute', * FROM ({CELL_MINUTE_TABLE})"""

STREAM_WATERMARK = f"""
    WITH {_closed_window_ctes(60_000)}
    SELECT {floor_to("utc", 60_000)} AS window_start, count(*) AS n_pings,
        count(DISTINCT taxi_id) AS n_taxis
    FROM released GROUP BY ALL"""

STREAM_TUMBLING_WINDOW = f"""
    WITH {_closed_window_ctes(1_800_000)}
    SELECT {SEGMENT_CODE} AS code, taxi_id, {floor_to("utc")} AS window_start, count(*) AS n_points,
        min(utc) AS first_utc, max(utc) AS last_utc
    FROM released GROUP BY ALL"""

STREAM_RESTART = f"""
    WITH {FEED}
    SELECT taxi_id, count(*) FILTER (delta != 0) AS n_changes,
        arg_max(passenger, seq)::BIGINT AS passenger
    FROM {with_delta("city_feed")} GROUP BY ALL HAVING n_changes > 0"""

LATEST_POSITION_STREAM = f"""
    WITH {FEED}
    SELECT taxi_id, seq, utc, lon, lat, speed, passenger, {cell(8)} AS cell_id,
        count(*) OVER (PARTITION BY taxi_id) AS n_pings
    FROM city_feed
    QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY utc DESC, seq DESC) = 1"""

DEDUPLICATE_STREAM = f"""
    WITH {FEED}
    SELECT taxi_id, utc, seq, lon, lat, speed, passenger FROM valid
    QUALIFY row_number() OVER (PARTITION BY taxi_id, utc ORDER BY seq) = 1"""

TRIPS_STREAM = f"""
    WITH {FEED},
    advancing AS (
        SELECT * FROM city_feed
        QUALIFY (utc <= max(utc) OVER (
            PARTITION BY taxi_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ) IS NOT TRUE),
    steps AS (
        SELECT *, lead(utc) OVER w AS next_utc, lead(lon) OVER w AS next_lon,
            lead(lat) OVER w AS next_lat, count(*) FILTER (passenger <= 0) OVER w AS trip
        FROM advancing WINDOW w AS (PARTITION BY taxi_id ORDER BY seq))
    SELECT taxi_id, min(utc) AS pickup_utc, max(next_utc) AS dropoff_utc,
        arg_min({cell(8)}, utc) AS pickup_cell,
        arg_max({cell(8, "next_lon", "next_lat")}, utc) AS dropoff_cell,
        count(*) + 1 AS n_points, sum({haversine_m("", "next_")}) AS distance_m
    FROM steps WHERE passenger > 0 GROUP BY taxi_id, trip HAVING count(next_utc) = count(*)"""

SLIDING_DEMAND_STREAM = f"""
    SELECT {cell(5)} AS cell_id, {floor_to("utc", 600_000)} - back AS window_start,
        count(*) FILTER (delta > 0) AS n_pickups, count(*) FILTER (delta < 0) AS n_dropoffs
    FROM ({STREAM_OCCUPANCY_DELTA}), (VALUES (0), (600000), (1200000)) slides(back)
    WHERE delta != 0 GROUP BY ALL"""

ZONE_CROSSINGS_STREAM = f"""
    WITH {FEED}, {zone_membership_cte("city_feed")},
    linked AS (
        SELECT seq, taxi_id, utc, lag(seq) OVER (PARTITION BY taxi_id ORDER BY seq) AS prev_seq
        FROM city_feed),
    was_inside AS (SELECT linked.seq, zone_id FROM linked JOIN inside ON prev_seq = inside.seq),
    crossings AS (
        SELECT *, 'enter' AS crossing FROM (FROM inside EXCEPT FROM was_inside)
        UNION ALL
        SELECT *, 'exit' FROM (FROM was_inside EXCEPT FROM inside))
    SELECT seq, zone_id, taxi_id, utc, crossing FROM crossings JOIN linked USING (seq)"""

SHIFTS_STREAM = f"""
    WITH {FEED},
    gaps AS (SELECT *, utc - lag(utc) OVER (PARTITION BY taxi_id ORDER BY utc) AS gap FROM valid)
    SELECT taxi_id, min(utc) AS start_utc, max(utc) AS end_utc, count(*) AS n_pings,
        count(*) FILTER (passenger > 0) AS n_occupied
    FROM (
        SELECT *, count(*) FILTER (gap >= 1800000) OVER (PARTITION BY taxi_id ORDER BY utc) AS shift
        FROM gaps)
    GROUP BY taxi_id, shift"""
