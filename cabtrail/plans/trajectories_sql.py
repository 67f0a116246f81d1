"""DuckDB SQL for cleaning, transforming and comparing trajectories."""

from cabtrail.plans.inputs_sql import CITY, STEPS, cell, haversine_m

REMOVE_GPS_SPIKES = f"""
    WITH {STEPS},
    remaining AS (
        SELECT taxi_id, utc, lon, lat, lag(lon) OVER w AS last_lon, lag(lat) OVER w AS last_lat
        FROM steps
        WHERE ({haversine_m("prev_")} / ((utc - prev_utc) / 1000) > 50
            AND {haversine_m("next_")} / ((next_utc - utc) / 1000) > 50) IS NOT TRUE
        WINDOW w AS (PARTITION BY taxi_id ORDER BY utc))
    SELECT taxi_id, utc, lon, lat, {haversine_m("last_")} AS step_m FROM remaining"""

RESAMPLE_TRACKS = f"""
    WITH {STEPS}
    SELECT taxi_id, utc AS minute_utc, lon, lat, passenger FROM track WHERE utc % 60000 = 0
    UNION ALL
    SELECT taxi_id, tick, lon + (next_lon - lon) * (tick - utc) / (next_utc - utc),
        lat + (next_lat - lat) * (tick - utc) / (next_utc - utc), passenger
    FROM (
        SELECT *, unnest(range(utc - utc % 60000 + 60000, next_utc, 60000)) AS tick
        FROM steps WHERE next_utc - utc <= 300000)"""

CO_TRAVELLING_TAXIS = f"""
    WITH {CITY},
    visits AS (
        SELECT DISTINCT taxi_id, utc - utc % 60000 AS slot, {cell(8)} AS cell
        FROM city WHERE speed > 0 AND NOT isnan(speed))
    SELECT a.taxi_id AS taxi_a, b.taxi_id AS taxi_b, count(DISTINCT slot) AS n_minutes,
        min(slot) AS first_minute, max(slot) AS last_minute
    FROM visits a JOIN visits b USING (slot, cell) WHERE a.taxi_id < b.taxi_id
    GROUP BY ALL HAVING n_minutes >= 5"""
