"""DuckDB SQL for loading, repairing, migrating and rebuilding the keyed stores."""

from cabtrail.plans.inputs_sql import (
    CITY,
    FEED,
    MINUTE_KEY,
    ON_GLOBE,
    PAYLOAD,
    SEGMENT_CODE,
    TRAJ_ID,
    cell,
    latest_entries,
    floor_to,
    label,
    parse_ctes,
)

_OLD_ARCHIVE = latest_entries("archived_points", "row_key, qualifier")
_OLD_SEGMENTS = latest_entries("stored_segments", "code, taxi_id")
_OLD_POINTS = f"""(
    SELECT code, taxi_id, write_seq, place, p.utc, p.lon, p.lat, p.speed
    FROM (SELECT *, unnest(points) AS p, generate_subscripts(points, 1) AS place
          FROM {_OLD_SEGMENTS}))"""

POINT_TABLE = f"""
    WITH {FEED}
    SELECT {cell(8)} || utc AS row_key, taxi_id AS qualifier, seq, {PAYLOAD} AS payload
    FROM strip_feed
    QUALIFY row_number() OVER (PARTITION BY row_key, taxi_id ORDER BY seq DESC) = 1"""

POINT_ARCHIVE_UPSERT = f"""
    WITH fresh AS ({POINT_TABLE})
    SELECT row_key, qualifier, IF(seq IS NULL, stored.payload, fresh.payload) AS payload,
        CASE WHEN seq IS NULL THEN 'kept' WHEN write_seq IS NULL THEN 'inserted' ELSE 'replaced' END
            AS action
    FROM {_OLD_ARCHIVE} stored FULL JOIN fresh USING (row_key, qualifier)"""

SEGMENTS = f"""
    WITH {FEED}
    SELECT {SEGMENT_CODE} AS code, taxi_id,
        (row_number() OVER (PARTITION BY code, taxi_id ORDER BY seq))::INTEGER AS pos,
        seq, utc, lon, lat, passenger
    FROM strip_feed"""

SEGMENT_TABLE = f"""
    SELECT code, taxi_id, count(*) AS n_points, arg_min(utc, seq) AS first_utc,
        arg_max(utc, seq) AS last_utc
    FROM ({SEGMENTS}) GROUP BY ALL"""

SEGMENTS_BACKFILL = f"""
    SELECT code, taxi_id, right(code, 4) AS cell_id, min({floor_to("utc")}) AS window_start,
        count(*) AS n_points, string_agg(utc, ',' ORDER BY seq) AS utc_list
    FROM ({SEGMENTS}) GROUP BY ALL"""

SEGMENTS_UPSERT = f"""
    SELECT code, taxi_id,
        CASE WHEN fresh.n_points IS NULL THEN 'kept' WHEN write_seq IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action,
        coalesce(fresh.n_points, len(points), 0) AS n_points,
        coalesce(fresh.first_utc, points[1].utc) AS first_utc,
        coalesce(fresh.last_utc, points[-1].utc) AS last_utc
    FROM {_OLD_SEGMENTS} stored FULL JOIN ({SEGMENT_TABLE}) fresh USING (code, taxi_id)"""

SEGMENTS_MERGE_POINTS = f"""
    WITH {FEED},
    fresh AS (SELECT {SEGMENT_CODE} AS code, * FROM strip_feed),
    rivals AS (
        SELECT code, taxi_id, utc, lon, lat, speed, 'feed' AS origin, seq AS rank FROM fresh
        UNION ALL
        SELECT code, taxi_id, utc, lon, lat, speed, 'stored', place
        FROM {_OLD_POINTS} SEMI JOIN fresh USING (code, taxi_id) WHERE utc IS NOT NULL),
    winners AS (
        SELECT * FROM rivals
        QUALIFY row_number() OVER (PARTITION BY code, taxi_id, utc ORDER BY origin, rank DESC) = 1)
    SELECT code, taxi_id, utc,
        (row_number() OVER (PARTITION BY code, taxi_id ORDER BY utc))::INTEGER AS pos,
        lon, lat, speed, origin
    FROM winners"""

SEGMENTS_TO_TRAJECTORIES = f"""
    WITH winners AS (
        SELECT * FROM {_OLD_POINTS} WHERE utc > 0 AND {ON_GLOBE}
        QUALIFY row_number()
            OVER (PARTITION BY taxi_id, utc ORDER BY write_seq DESC, place DESC) = 1)
    SELECT {TRAJ_ID} AS traj_id, utc,
        (row_number() OVER (PARTITION BY traj_id ORDER BY utc))::INTEGER AS pos,
        lon, lat, speed, code
    FROM winners"""

CELL_MINUTE_TABLE = f"""
    WITH {FEED}
    SELECT {MINUTE_KEY} AS row_key, taxi_id || utc AS qualifier, {TRAJ_ID} AS traj_id, lon, lat,
        utc, seq
    FROM city_feed
    QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY seq DESC) = 1"""

DAILY_TRAJECTORY_TABLE = f"""
    WITH {CITY},
    winners AS (
        SELECT {TRAJ_ID} AS traj_id, utc, arg_max(lon, seq) AS lon, arg_max(lat, seq) AS lat,
            count(*) - 1 AS lost
        FROM city GROUP BY ALL)
    SELECT traj_id, count(*) AS n_points, sum(lost)::BIGINT AS n_replaced,
        min(utc) AS first_utc, arg_min(lon, utc) AS first_lon, arg_min(lat, utc) AS first_lat,
        max(utc) AS last_utc, arg_max(lon, utc) AS last_lon, arg_max(lat, utc) AS last_lat
    FROM winners GROUP BY ALL"""

TRAJECTORY_INCREMENTAL_LOAD = f"""
    WITH {FEED},
    loaded AS (
        SELECT {label("epoch_ms(received_at)")} AS load_day, {label("utc")} AS event_day, taxi_id,
            utc, count(*) AS n
        FROM city_feed GROUP BY ALL),
    loads AS (
        SELECT load_day, event_day, sum(n)::BIGINT AS n_pings,
            count(*) FILTER (is_new) AS n_inserted, count(*) FILTER (NOT is_new) AS n_matched
        FROM (SELECT *, load_day = min(load_day) OVER (PARTITION BY taxi_id, utc) AS is_new
            FROM loaded)
        GROUP BY ALL)
    SELECT *, (sum(n_inserted) OVER (PARTITION BY event_day ORDER BY load_day))::BIGINT AS n_total
    FROM loads"""

ARCHIVE_MIGRATION = f"""
    WITH {parse_ctes(f"(SELECT row_key, qualifier, payload AS line FROM {_OLD_ARCHIVE})")}
    SELECT row_key, qualifier,
        CASE WHEN row_key != {cell(8)} || t[8] OR qualifier != taxi_id THEN 'bad_key'
            WHEN t[8] != utc::VARCHAR THEN 'time_shifted' ELSE 'ok' END AS status,
        taxi_id, lon, lat, direction, speed, passenger, utc, {cell(8)} || utc AS new_row_key
    FROM valid
    UNION ALL BY NAME
    SELECT row_key, qualifier, 'bad_payload' AS status FROM parsed WHERE error IS NOT NULL"""

STORE_COMPACTION = """
    WITH writes AS (
        SELECT 'archived_points' AS store, left(row_key, 4) AS cell_id, row_key, qualifier,
            write_seq
        FROM archived_points
        UNION ALL
        SELECT 'index_cells', left(row_key, 4), row_key, qualifier, write_seq FROM index_cells
        UNION ALL
        SELECT 'stored_segments', right(code, 4), code, taxi_id, write_seq FROM stored_segments)
    SELECT store, cell_id, count(*) AS n_rows, count(DISTINCT write_seq) AS n_writes,
        count(DISTINCT (row_key, qualifier)) AS n_entries, min(kept) AS oldest_kept
    FROM (SELECT *, max(write_seq) OVER (PARTITION BY store, row_key, qualifier) AS kept
        FROM writes)
    GROUP BY ALL"""

RESET_TABLE = POINT_TABLE

RESET_AND_REBUILD = f"""
    SELECT table_name, table_name != 'daily' AS existed, entries_before,
        0::BIGINT AS entries_after_reset, entries_rebuilt
    FROM (VALUES
        ('point_archive', (SELECT count(*) FROM {_OLD_ARCHIVE}),
            (SELECT count(*) FROM ({POINT_TABLE}))),
        ('segments', (SELECT count(*) FROM {_OLD_SEGMENTS}),
            (SELECT count(*) FROM ({SEGMENT_TABLE}))),
        ('cell_minute', (SELECT count(DISTINCT (row_key, qualifier)) FROM index_cells),
            (SELECT count(*) FROM ({CELL_MINUTE_TABLE}))),
        ('daily', 0, (WITH {FEED} SELECT count(DISTINCT (taxi_id, utc)) FROM city_feed))
    ) counts(table_name, entries_before, entries_rebuilt)"""
