"""DuckDB SQL for lookups and zones."""

from cabtrail.plans.inputs_sql import STEPS, TRACK, haversine_m


def zone_membership_cte(points: str) -> str:
    """Build the ``inside`` CTE: a point-in-polygon join yielding ``(seq, zone_id)`` pairs."""
    return f"""
    edges AS (
        SELECT zone_id, ring[i].lon AS x1, ring[i].lat AS y1, ring[i % len(ring) + 1].lon AS x2,
            ring[i % len(ring) + 1].lat AS y2
        FROM (
            SELECT *, generate_subscripts(ring, 1) AS i FROM zones
            WHERE len(ring) >= 3 AND len(ring) = len(list_filter(
                ring, lambda v: v.lon BETWEEN -180 AND 180 AND v.lat BETWEEN -90 AND 90)))),
    inside AS (
        SELECT seq, zone_id FROM {points}
        JOIN edges ON lat >= least(y1, y2) AND lat < greatest(y1, y2)
        GROUP BY ALL
        HAVING count(*) FILTER (lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1)"""


AREA_TIME_SEARCH = f"""
    WITH {TRACK}
    SELECT request_id, taxi_id, count(*) AS n_points, min(utc) AS first_utc, max(utc) AS last_utc
    FROM area_requests JOIN track ON lon BETWEEN min_lon AND max_lon
        AND lat BETWEEN min_lat AND max_lat AND utc >= from_utc AND utc < to_utc
    WHERE NOT isnan(max_lon) AND NOT isnan(max_lat) GROUP BY ALL"""

TRAJECTORY_LOOKUP = f"""
    WITH {TRACK}
    SELECT request_id, utc,
        (row_number() OVER (PARTITION BY request_id ORDER BY utc))::INTEGER AS pos, lon, lat,
            passenger
    FROM taxi_requests JOIN track USING (taxi_id) WHERE utc >= from_utc AND utc < to_utc"""

POSITION_AT_TIME = f"""
    WITH {STEPS},
    found AS (
        SELECT *, (from_utc - utc) / (next_utc - utc) AS share
        FROM taxi_requests r LEFT JOIN steps ON r.taxi_id = steps.taxi_id
            AND (utc = from_utc
                OR utc < from_utc AND from_utc < next_utc AND next_utc - utc <= 300000))
    SELECT request_id,
        CASE WHEN utc IS NULL THEN 'unknown' WHEN utc = from_utc THEN 'exact'
            ELSE 'interpolated' END
            AS status,
        IF(utc = from_utc, lon, lon + (next_lon - lon) * share) AS lon,
        IF(utc = from_utc, lat, lat + (next_lat - lat) * share) AS lat
    FROM found"""

NEAREST_VACANT_TAXIS = f"""
    WITH {TRACK},
    latest AS (
        SELECT request_id, taxi_id, t.utc AS seen_utc, passenger, {haversine_m("r.", "t.")} AS distance_m
        FROM point_requests r JOIN track t ON r.utc BETWEEN t.utc AND t.utc + 120000
        WHERE r.lon BETWEEN -180 AND 180 AND r.lat BETWEEN -90 AND 90
        QUALIFY row_number() OVER (PARTITION BY request_id, taxi_id ORDER BY t.utc DESC) = 1)
    SELECT request_id,
        (row_number() OVER (PARTITION BY request_id ORDER BY distance_m, taxi_id))::INTEGER AS pos,
        taxi_id, seen_utc, distance_m
    FROM latest WHERE passenger <= 0 AND distance_m <= 2000 QUALIFY pos <= 3"""

ZONE_TRAFFIC = f"""
    WITH {TRACK}, {zone_membership_cte("track")}
    SELECT zone_id, utc - utc % 3600000 AS hour_start, count(*) AS n_points,
        count(*) FILTER (passenger > 0) AS n_occupied, count(DISTINCT taxi_id) AS n_taxis
    FROM track JOIN inside USING (seq) GROUP BY ALL"""

ZONE_VISITS = f"""
    WITH {STEPS}, {zone_membership_cte("track")},
    numbered AS (
        SELECT *, row_number() OVER w + count(*) FILTER (utc - prev_utc > 300000) OVER w AS place
        FROM steps WINDOW w AS (PARTITION BY taxi_id ORDER BY utc))
    SELECT zone_id, taxi_id, min(utc) AS enter_utc, max(utc) AS leave_utc, count(*) AS n_points,
        coalesce(first(passenger ORDER BY utc) <= 0 AND last(passenger ORDER BY utc) > 0, false)
            AS found_passenger
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY zone_id, taxi_id ORDER BY utc) AS visit
        FROM numbered JOIN inside USING (seq))
    GROUP BY zone_id, taxi_id, visit"""
