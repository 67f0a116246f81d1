"""DuckDB SQL for parsing, filtering, binning and down-sampling."""

from cabtrail.plans.inputs_sql import (
    CITY,
    FEED,
    IN_CITY,
    IN_STRIP,
    MINUTE_KEY,
    ON_GLOBE,
    TRAJ_ID,
    cell,
    floor_to,
    label,
)

_PING_SELECT_LIST = f"seq, taxi_id, time_text, lon, lat, direction, speed, passenger, utc, {cell(4)} AS cell_id"

PARSE_PINGS = f"WITH {FEED} SELECT {_PING_SELECT_LIST} FROM valid"

MALFORMED_PINGS = (
    f"WITH {FEED} SELECT seq, line, error FROM parsed WHERE error IS NOT NULL"
)

PARSE_ZERO_FILL = f"""
    WITH {FEED},
    counted AS (
        SELECT *, ['bad_lon', 'bad_lat', 'bad_direction', 'bad_speed', 'bad_passenger'] AS faults,
            coalesce(list_position(faults, error) - 1, 5) AS n
        FROM parsed WHERE len(t) = 8)
    SELECT seq, taxi_id, time_text, IF(n >= 1, lon, 0) AS lon, IF(n >= 2, lat, 0) AS lat,
        IF(n >= 3, direction, 0) AS direction, IF(n >= 4, speed, 0) AS speed,
        IF(n = 5, passenger, 0) AS passenger, IF(n = 5, coalesce(utc, 0), 0) AS utc,
        IF(n = 5 AND {ON_GLOBE}, {cell(4)}, NULL) AS cell_id
    FROM counted"""

EVENT_TIME = f"""
    WITH {FEED} SELECT seq, time_text, coalesce(utc, 0) AS utc FROM parsed WHERE len(t) = 8"""

TIME_BUCKETS = f"""
    SELECT seq, coalesce(known, 0) AS utc, coalesce({label("known")}, '') AS day_label,
        coalesce({label("known", "%Y%m%d%H%M")}, '') AS minute_label,
        coalesce({label(floor_to("known"), "%Y%m%d%H%M%S")}, '') AS window_label
    FROM (SELECT seq, nullif(utc, 0) AS known FROM pings)"""

# The fleet's time zone has been UTC+8 with no daylight saving time since 1992.
LOCAL_TIME_BUCKETS = f"""
    WITH {FEED},
    timed AS (SELECT seq, nullif(utc, 28800000) AS wall FROM parsed WHERE len(t) = 8)
    SELECT seq, coalesce(wall - 28800000, 0) AS utc, coalesce({label("wall")}, '') AS day_label,
        coalesce({label("wall", "%Y%m%d%H%M")}, '') AS minute_label,
        coalesce({label(floor_to("wall"), "%Y%m%d%H%M%S")}, '') AS window_label,
        coalesce({label("wall - 28800000")}, '') AS utc_day_label
    FROM timed"""

ASSIGN_CELLS = f"""
    SELECT seq, cell_12[:4] AS cell_4, cell_12[:8] AS cell_8, cell_12
    FROM (SELECT seq, IF({ON_GLOBE}, {cell(12)}, NULL) AS cell_12 FROM pings)"""

SIMPLE_POINTS = f"""
    WITH {CITY}
    SELECT {MINUTE_KEY} AS row_key, taxi_id || utc AS qualifier, {TRAJ_ID} AS traj_id, lon, lat,
        utc, seq
    FROM city"""

BBOX_STRICT = f"SELECT * FROM pings WHERE {IN_STRIP} AND lat < 114.3757"

BBOX_INCLUSIVE = f"SELECT * FROM pings WHERE {IN_CITY}"

MOVING_PINGS = """
    SELECT seq, taxi_id, lon, lat, speed, utc FROM pings WHERE speed > 0 AND NOT isnan(speed)"""

FIRST_PER_KEY = f"""
    WITH {CITY}
    SELECT {cell(4)} AS cell_id, seq, {TRAJ_ID} AS traj_id, lon, lat, utc FROM city
    QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY seq) = 1"""

FIRST_PER_WINDOW = f"""
    WITH {CITY}
    SELECT {MINUTE_KEY} AS row_key, seq, {TRAJ_ID} AS traj_id, lon, lat, utc FROM city
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY seq) = 1"""

CONSOLE_PREVIEW = (
    f"WITH {FEED} SELECT {_PING_SELECT_LIST} FROM strip_feed ORDER BY seq DESC LIMIT 20"
)
