"""DuckDB SQL expressions and CTEs shared across queries."""

from cabtrail.functions.geohash import ALPHABET

IN_CITY = "lon BETWEEN 113.8499 AND 114.8854 AND lat BETWEEN 30.3071 AND 30.8692"
IN_STRIP = "lon > 114.3509 AND lon < 114.3757 AND lat > 30.5184"
ON_GLOBE = "coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false)"
HOUR = "CAST({} // 3600000 % 24 AS INTEGER)"


def grid_index(value: str, limit: int, bits: int) -> str:
    """Build SQL for a coordinate's bin out of ``2**bits``, checked against its exact lower bound."""
    bin_width = f"({2 * limit}::DOUBLE / {2**bits})"
    estimate = f"least(floor(({value} + {limit}) / {bin_width}), {2**bits - 1})"
    return f"TRY_CAST({estimate} - ({value} < {estimate} * {bin_width} - {limit})::INTEGER AS BIGINT)"


def cell(precision: int, lon: str = "lon", lat: str = "lat") -> str:
    """Build SQL that encodes valid coordinates as a geohash by interleaving bits."""
    digits = []
    for start in range(0, 5 * precision, 5):
        bits = [
            f"((g[{bit % 2 + 1}] >> {29 - bit // 2}) & 1) * {2 ** (4 - bit + start)}"
            for bit in range(start, start + 5)
        ]
        digits.append(f"'{ALPHABET}'[1 + {' + '.join(bits)}]")
    grid_indices = f"[[{grid_index(lon, 180, 30)}, {grid_index(lat, 90, 30)}]]"
    return f"list_transform({grid_indices}, lambda g: {' || '.join(digits)})[1]"


def label(utc: str, pattern: str = "%Y%m%d") -> str:
    """Build SQL that formats an epoch-millisecond timestamp as a UTC string."""
    return f"strftime(epoch_ms({utc}), '{pattern}')"


def floor_to(utc: str, window_ms: int | str = 1_800_000) -> str:
    """Build SQL that floors a timestamp to the start of its epoch-aligned window."""
    return f"({utc} - ({utc} % {window_ms} + {window_ms}) % {window_ms})"


def haversine_m(a: str, b: str = "") -> str:
    """Build SQL for the haversine distance in metres; ``a`` and ``b`` are column prefixes."""
    return f"""(2 * 6371000 * asin(sqrt(
        sin(radians({b}lat - {a}lat) / 2) ** 2
        + cos(radians({a}lat)) * cos(radians({b}lat)) * sin(radians({b}lon - {a}lon) / 2) ** 2)))"""


def percentile(value: str, percent: int = 50) -> str:
    """Build SQL for the nearest-rank percentile of a group."""
    return f"list_sort(list({value}))[(count({value}) * {percent} + 99) // 100]"


def format_double(value: str) -> str:
    """Build SQL for a double's shortest string, in scientific notation outside [0.001, 1e7)."""
    digits = f"trim(replace(split_part(abs({value})::VARCHAR, 'e', 1), '.', ''), '0')"
    return f"""CASE
        WHEN {value}::VARCHAR LIKE '%nan' THEN 'NaN'
        WHEN {value}::VARCHAR LIKE '%inf' THEN replace({value}::VARCHAR, 'inf', 'Infinity')
        WHEN {value} = 0 OR abs({value}) >= 0.001 AND abs({value}) < 1e7 THEN {value}::VARCHAR
        ELSE IF({value} < 0, '-', '') || {digits}[1] || '.'
            || coalesce(nullif({digits}[2:], ''), '0')
            || 'E' || split_part(printf('%.14e', {value}), 'e', 2)::INTEGER END"""


TRAJ_ID = f"{label('utc')} || '-' || taxi_id"
MINUTE_KEY = f"{cell(4)} || {label('utc', '%Y%m%d%H%M')}"
SEGMENT_CODE = f"{label(floor_to('utc'), '%Y%m%d%H%M%S')} || {cell(4)}"
LOCATION = f"{format_double('lat')} || ',' || {format_double('lon')}"
PAYLOAD = f"""concat_ws(',', taxi_id, time_text, {format_double("lon")}, {format_double("lat")},
    {format_double("direction")}, {format_double("speed")}, passenger, utc)"""


def parse_ctes(source: str) -> str:
    """Build the ``parsed`` and ``valid`` CTEs over a relation with a ``line`` column."""
    number_pattern = (
        r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *"
    )
    timestamp_pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    )
    double_columns = ", ".join(
        f"IF(regexp_full_match(t[{i}], '{number_pattern}'), TRY_CAST(trim(t[{i}]) AS DOUBLE), NULL)"
        f" AS {name}"
        for i, name in enumerate(("lon", "lat", "direction", "speed"), 3)
    )
    return f"""
    fields AS (
        SELECT *, t[1] AS taxi_id, t[2] AS time_text, {double_columns},
            IF(regexp_full_match(t[7], '[+-]?[0-9]+'), TRY_CAST(t[7] AS INTEGER), NULL)
                AS passenger,
            IF(regexp_full_match(t[2], '{timestamp_pattern}'), epoch_ms(TRY_CAST(t[2] AS TIMESTAMP)), NULL)
                AS utc
        FROM (SELECT *, string_split(rtrim(line, ','), ',') AS t FROM {source})),
    parsed AS MATERIALIZED (
        SELECT *, CASE
            WHEN line IS NULL OR len(t) != 8 THEN 'bad_arity'
            WHEN lon IS NULL THEN 'bad_lon'
            WHEN lat IS NULL THEN 'bad_lat'
            WHEN direction IS NULL THEN 'bad_direction'
            WHEN speed IS NULL THEN 'bad_speed'
            WHEN passenger IS NULL THEN 'bad_passenger'
            WHEN utc IS NULL THEN 'bad_time'
            WHEN NOT {ON_GLOBE} THEN 'bad_coordinate' END AS error
        FROM fields),
    valid AS (SELECT * FROM parsed WHERE error IS NULL)"""


def latest_entries(table: str, key: str) -> str:
    """Build a subquery that selects the latest entry per key from an exported store."""
    is_latest = f"row_number() OVER (PARTITION BY {key} ORDER BY write_seq DESC) = 1"
    return f"(SELECT * FROM {table} QUALIFY {is_latest})"


def with_delta(source: str, order_by: str = "seq") -> str:
    """Build a subquery that drops null ``passenger`` rows and adds its per-taxi ``delta``."""
    return f"""(
        SELECT *, passenger::BIGINT
            - lag(passenger, 1, 0) OVER (PARTITION BY taxi_id ORDER BY {order_by}) AS delta
        FROM {source} WHERE passenger IS NOT NULL)"""


FEED = f"""{parse_ctes("ping_messages")},
    strip_feed AS (SELECT * FROM valid WHERE {IN_STRIP}),
    city_feed AS (SELECT * FROM valid WHERE {IN_CITY})"""

CITY = (
    f"city AS (SELECT * FROM pings WHERE taxi_id IS NOT NULL AND utc > 0 AND {IN_CITY})"
)

TRACK = f"""{CITY},
    track AS (
        SELECT * FROM city
        QUALIFY row_number() OVER (PARTITION BY taxi_id, utc ORDER BY seq DESC) = 1)"""

STEPS = f"""{TRACK},
    steps AS (
        SELECT *, lead(utc) OVER w AS next_utc, lead(lon) OVER w AS next_lon,
            lead(lat) OVER w AS next_lat, lag(utc) OVER w AS prev_utc, lag(lon) OVER w AS prev_lon,
            lag(lat) OVER w AS prev_lat
        FROM track WINDOW w AS (PARTITION BY taxi_id ORDER BY utc)),
    legs AS (
        SELECT *, {haversine_m("", "next_")} AS leg_m, next_utc - utc AS leg_ms FROM steps
        WHERE leg_ms <= 300000 AND leg_m / (leg_ms / 1000) <= 50)"""

SPELLS = f"""{TRACK},
    metered AS (
        SELECT *, passenger > 0 AS occupied, lag(passenger > 0) OVER w AS was_occupied,
            lead(utc) OVER w AS next_utc, lead(lon) OVER w AS next_lon, lead(lat) OVER w AS next_lat
        FROM track WHERE passenger IS NOT NULL WINDOW w AS (PARTITION BY taxi_id ORDER BY utc)),
    spells AS (
        SELECT taxi_id, spell, occupied, min(utc) AS pickup_utc, arg_min(lon, utc) AS pickup_lon,
            arg_min(lat, utc) AS pickup_lat, max(next_utc) AS dropoff_utc,
            arg_max(next_lon, utc) AS dropoff_lon, arg_max(next_lat, utc) AS dropoff_lat,
            count(*) + 1 AS n_points, sum({haversine_m("", "next_")}) AS distance_m
        FROM (
            SELECT *, count_if(occupied IS DISTINCT FROM was_occupied)
                OVER (PARTITION BY taxi_id ORDER BY utc) AS spell
            FROM metered)
        GROUP BY ALL HAVING count(next_utc) = count(*) AND max(next_utc - utc) <= 300000),
    trips AS (SELECT * EXCLUDE (spell, occupied) FROM spells WHERE occupied)"""
