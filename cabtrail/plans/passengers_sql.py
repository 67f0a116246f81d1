"""DuckDB SQL for pick-ups, drop-offs, trips and demand."""

from cabtrail.plans.inputs_sql import (
    CITY,
    FEED,
    HOUR,
    SPELLS,
    cell,
    floor_to,
    grid_index,
    haversine_m,
    percentile,
    with_delta,
)

_PICKUPS = f"{CITY}, pickups AS (SELECT * FROM {with_delta('city')} WHERE delta > 0)"

OCCUPANCY_DELTA = (
    f"WITH {CITY} SELECT seq, taxi_id, utc, lat, lon, delta FROM {with_delta('city')}"
)

CHANGE_POINTS = f"{OCCUPANCY_DELTA} WHERE delta != 0"

OCCUPANCY_CHANGES_FROM_FILES = rf"""
    WITH {FEED}, filed AS (SELECT * FROM city_feed WHERE NOT regexp_matches(line, '[\r\n]'))
    SELECT line, taxi_id, utc, lat, lon, delta FROM {with_delta("filed", "utc, line")}
    WHERE delta != 0"""

PASSENGER_TRIPS = f"WITH {SPELLS} SELECT * FROM trips"

ORIGIN_DESTINATION_MATRIX = f"""
    WITH {SPELLS},
    matrix AS (
        SELECT {cell(5, "pickup_lon", "pickup_lat")} AS origin_cell,
            {cell(5, "dropoff_lon", "dropoff_lat")} AS destination_cell,
            {HOUR.format("pickup_utc")} AS hour_of_day, count(*) AS n_trips,
            avg(distance_m) AS mean_distance_m,
            {percentile("dropoff_utc - pickup_utc")} AS median_duration_ms
        FROM trips GROUP BY ALL)
    SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY origin_cell, hour_of_day) AS origin_share
    FROM matrix"""

VACANT_SEARCH_TIMES = f"""
    WITH {SPELLS}
    SELECT {cell(6, "pickup_lon", "pickup_lat")} AS cell_id, count(*) AS n_searches,
        {percentile("dropoff_utc - pickup_utc")} AS median_search_ms,
        avg(distance_m) AS mean_cruise_m
    FROM spells WHERE NOT occupied AND spell > 1 GROUP BY ALL"""

CONCURRENT_TRIPS = f"""
    WITH {SPELLS},
    clipped AS (
        SELECT window_start, greatest(pickup_utc, window_start) AS since,
            least(dropoff_utc, window_start + 1800000) AS till
        FROM (
            SELECT *, unnest(range({floor_to("pickup_utc")}, dropoff_utc, 1800000)) AS window_start
            FROM trips)),
    peaks AS (
        SELECT window_start, count(*) AS peak_trips, peak_utc
        FROM (SELECT DISTINCT window_start, since AS peak_utc FROM clipped)
        JOIN clipped USING (window_start) WHERE since <= peak_utc AND peak_utc < till
        GROUP BY window_start, peak_utc
        QUALIFY row_number()
            OVER (PARTITION BY window_start ORDER BY peak_trips DESC, peak_utc) = 1)
    SELECT window_start, count(*) AS n_trips, peak_trips, peak_utc,
        sum(till - since)::BIGINT AS trip_ms
    FROM clipped JOIN peaks USING (window_start) GROUP BY ALL"""

DETOUR_TRIPS = f"""
    WITH {SPELLS},
    placed AS (
        SELECT *, {cell(6, "pickup_lon", "pickup_lat")}
            || {cell(6, "dropoff_lon", "dropoff_lat")} AS ends
        FROM trips),
    usual AS (
        SELECT ends, count(*) AS n_peers, {percentile("distance_m")} AS usual_m
        FROM placed GROUP BY ALL)
    SELECT taxi_id, pickup_utc, distance_m, n_peers, usual_m,
        n_peers >= 3 AND distance_m > 1.5 * usual_m AS is_detour
    FROM placed JOIN usual USING (ends)"""

FREQUENT_ROUTES = f"""
    WITH {SPELLS},
    visited AS (
        SELECT taxi_id, pickup_utc, utc, {cell(6)} AS cell
        FROM trips JOIN metered USING (taxi_id) WHERE utc BETWEEN pickup_utc AND dropoff_utc
        QUALIFY cell IS DISTINCT FROM lag(cell)
            OVER (PARTITION BY taxi_id, pickup_utc ORDER BY utc)),
    ahead AS (
        SELECT *, list(cell) OVER (
            PARTITION BY taxi_id, pickup_utc ORDER BY utc ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING
        ) AS cells
        FROM visited)
    SELECT array_to_string(cells[:n], '>') AS route, n::INTEGER AS n_cells,
        count(DISTINCT (taxi_id, pickup_utc)) AS n_trips
    FROM ahead, range(3, 7) lengths(n) WHERE len(cells) >= n
    GROUP BY ALL HAVING n_trips >= 2 AND n_trips * 1000 >= (SELECT count(*) FROM trips)"""

SHAREABLE_TRIPS = f"""
    WITH {SPELLS},
    partners AS (
        SELECT a.taxi_id, a.pickup_utc, count(*) OVER w AS n, b.taxi_id AS partner_taxi_id,
            b.pickup_utc AS partner_pickup_utc
        FROM trips a JOIN trips b
            ON b.pickup_utc BETWEEN a.pickup_utc - 300000 AND a.pickup_utc + 300000
        WHERE a.taxi_id != b.taxi_id AND {haversine_m("a.pickup_", "b.pickup_")} <= 500
            AND {haversine_m("a.dropoff_", "b.dropoff_")} <= 500
        WINDOW w AS (PARTITION BY a.taxi_id, a.pickup_utc)
        QUALIFY row_number()
            OVER (w ORDER BY abs(b.pickup_utc - a.pickup_utc), b.taxi_id, b.pickup_utc) = 1)
    SELECT taxi_id, pickup_utc, coalesce(n, 0) AS n_partners, partner_taxi_id, partner_pickup_utc
    FROM trips LEFT JOIN partners USING (taxi_id, pickup_utc)"""

PICKUP_DROPOFF_HEAT_MAP = f"""
    WITH {CITY}
    SELECT {cell(6)} AS cell_id, {floor_to("utc")} AS window_start,
        count(*) FILTER (delta > 0) AS n_pickups, count(*) FILTER (delta < 0) AS n_dropoffs,
        count(DISTINCT taxi_id) FILTER (passenger <= 0) AS n_vacant_taxis,
        n_pickups / nullif(n_vacant_taxis, 0) AS pickups_per_vacant
    FROM {with_delta("city")} GROUP BY 1, 2"""

TOP_PICKUP_CELLS = f"""
    WITH {_PICKUPS},
    counts AS (
        SELECT {HOUR.format("utc")} AS hour_of_day, {cell(7)} AS cell_id, count(*) AS n_pickups,
            count(DISTINCT taxi_id) AS n_taxis
        FROM pickups GROUP BY ALL)
    SELECT hour_of_day,
        (row_number() OVER (PARTITION BY hour_of_day ORDER BY n_pickups DESC, cell_id))::INTEGER
            AS pos,
        cell_id, n_pickups, n_taxis
    FROM counts QUALIFY pos <= 10"""

PICKUP_HOTSPOTS = f"""
    WITH RECURSIVE {_PICKUPS},
    dense AS (
        SELECT {cell(7)} AS cell_id, {grid_index("lon", 180, 18)} AS x, {grid_index("lat", 90, 17)} AS y,
            count(*) AS n_pickups
        FROM pickups GROUP BY ALL HAVING n_pickups >= 3),
    links AS MATERIALIZED (
        SELECT a.cell_id, b.cell_id AS neighbour
        FROM dense a JOIN dense b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1),
    reached(origin, cell_id) AS (
        SELECT cell_id, cell_id FROM dense
        UNION SELECT origin, neighbour FROM reached JOIN links USING (cell_id)
        WHERE origin < neighbour)
    SELECT *, count(*) OVER w AS hotspot_cells, (sum(n_pickups) OVER w)::BIGINT AS hotspot_pickups
    FROM (
        SELECT cell_id, n_pickups, min(origin) AS hotspot_id
        FROM dense JOIN reached USING (cell_id) GROUP BY ALL)
    WINDOW w AS (PARTITION BY hotspot_id)"""

DROPOFF_HOT_SPOT_SCORES = f"""
    WITH {SPELLS},
    counts AS (
        SELECT {cell(6, "dropoff_lon", "dropoff_lat")} AS cell_id,
            {grid_index("dropoff_lon", 180, 15)} AS x,
            {grid_index("dropoff_lat", 90, 15)} AS y, {HOUR.format("dropoff_utc")} AS h, count(*) AS k
        FROM trips GROUP BY ALL),
    slots AS (
        SELECT x, y, h, coalesce(k, 0) AS k
        FROM generate_series({grid_index("113.8499", 180, 15)}, {grid_index("114.8854", 180, 15)}) xs(x)
        CROSS JOIN generate_series({grid_index("30.3071", 90, 15)}, {grid_index("30.8692", 90, 15)}) ys(y)
        CROSS JOIN range(24) hs(h) LEFT JOIN counts USING (x, y, h)),
    around AS (
        SELECT cell_id, c.h AS hour_of_day, c.k AS n_dropoffs,
            sum(s.k)::BIGINT AS neighbourhood_dropoffs, count(*) AS w
        FROM counts c, range(-1, 2) dxs(dx), range(-1, 2) dys(dy), range(23, 26) dhs(dh), slots s
        WHERE s.x = c.x + dx AND s.y = c.y + dy AND s.h = (c.h + dh) % 24 GROUP BY ALL)
    SELECT around.* EXCLUDE (w),
        (neighbourhood_dropoffs - m * w) / (nullif(s, 0) * sqrt((n * w - w * w) / (n - 1)))
            AS z_score
    FROM around, (SELECT count(*) AS n, avg(k) AS m, stddev_pop(k) AS s FROM slots)"""
