"""DuckDB SQL for data quality audits and tuning studies."""

from cabtrail.plans.inputs_sql import (
    CITY,
    FEED,
    IN_CITY,
    IN_STRIP,
    ON_GLOBE,
    cell,
    latest_entries,
    floor_to,
    label,
    percentile,
    with_delta,
)

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

SEGMENT_AUDIT = f"""
    WITH lists AS {latest_entries("stored_segments", "code, taxi_id")},
    listed AS (
        SELECT code, taxi_id, place, p.taxi_id AS own_taxi, p.utc, p.lon, p.lat
        FROM (SELECT *, unnest(points) AS p, generate_subscripts(points, 1) AS place FROM lists)),
    usable AS (
        SELECT *, {cell(4)} AS cell,
            lag(utc) OVER (PARTITION BY code, taxi_id ORDER BY place) AS prev_utc
        FROM listed WHERE utc > 0 AND {ON_GLOBE})
    SELECT code, taxi_id, n_points, n_points - count(utc) AS n_unusable,
        count(utc) FILTER (own_taxi IS DISTINCT FROM taxi_id) AS n_wrong_taxi,
        count(*) FILTER ({label(floor_to("utc"), "%Y%m%d%H%M%S")} != code[:14]) AS n_wrong_window,
        count(*) FILTER (cell != code[15:]) AS n_wrong_cell,
        count(*) FILTER (utc < prev_utc) AS n_backward,
        count(utc) - count(DISTINCT utc) AS n_repeated
    FROM (SELECT code, taxi_id, coalesce(len(points), 0) AS n_points FROM lists)
    LEFT JOIN usable USING (code, taxi_id) GROUP BY code, taxi_id, n_points"""

SEGMENT_SIZE_STUDY = f"""
    WITH {CITY},
    sizes AS (
        SELECT window_minutes, cell_length, utc // (window_minutes * 60000) AS slot, taxi_id,
            left(cell, cell_length), count(*) AS n
        FROM (SELECT *, {cell(8)} AS cell FROM city),
            (VALUES (5), (10), (30), (60), (120)) w(window_minutes),
            (VALUES (4), (6), (8)) c(cell_length)
        GROUP BY ALL)
    SELECT window_minutes, cell_length, count(*) AS n_segments, avg(n) AS mean_points,
        {percentile("n", 99)} AS p99_points, max(n) AS max_points,
        max(in_window)::BIGINT AS peak_window_points
    FROM (SELECT *, sum(n) OVER (PARTITION BY window_minutes, cell_length, slot) AS in_window
        FROM sizes)
    GROUP BY ALL"""

LATENESS_STUDY = f"""
    WITH {FEED},
    delays(delay_s) AS (VALUES (0), (30), (120), (600), (3600)),
    per_segment AS (
        SELECT delay_s, {floor_to("utc")}, {cell(4)}, taxi_id, count(*) AS n,
            count(*) FILTER (front - utc > delay_s * 1000) AS behind,
            count(*) FILTER (front >= {floor_to("utc")} + 1800000 + delay_s * 1000) AS dropped
        FROM (SELECT *, max(utc) OVER (ORDER BY seq {_PRECEDING_ROWS_FRAME}) AS front FROM valid), delays
        WHERE {IN_STRIP} GROUP BY ALL)
    SELECT delay_s, coalesce(sum(n), 0)::BIGINT AS n_pings,
        coalesce(sum(behind), 0)::BIGINT AS n_behind,
        coalesce(sum(dropped), 0)::BIGINT AS n_dropped,
        count(*) FILTER (dropped > 0) AS n_segments_hit,
        count(*) FILTER (dropped = n) AS n_segments_lost
    FROM delays LEFT JOIN per_segment USING (delay_s) GROUP BY ALL"""

CHANGE_ORDER_AUDIT = f"""
    WITH {CITY}
    SELECT seq, a.taxi_id, a.utc, a.delta AS arrival_delta, t.delta AS time_delta,
        CASE WHEN t.delta = 0 THEN 'invented' WHEN a.delta = 0 THEN 'hidden' ELSE 'altered' END
            AS verdict
    FROM {with_delta("city")} a JOIN {with_delta("city", "utc, seq")} t USING (seq)
    WHERE a.delta != t.delta"""

FEED_HEALTH = f"""
    WITH {FEED},
    marked AS (
        SELECT *, error IS NULL AS ok, epoch_us(received_at) // 1000 AS arrival,
            IF(ok, arrival - utc, NULL) AS delay, seq > min(seq) OVER (PARTITION BY line) AS resent
        FROM parsed)
    SELECT {floor_to("arrival")} AS window_start, count(*) AS n_messages,
        count(*) FILTER (NOT ok) AS n_invalid, count(*) FILTER (ok AND resent) AS n_resent,
        count(*) FILTER (ok AND {IN_CITY}) AS n_in_city,
        count(DISTINCT taxi_id) FILTER (ok) AS n_taxis,
        count(*) FILTER (delay > 120000) AS n_delayed, {percentile("delay")} AS median_delay_ms
    FROM marked GROUP BY ALL"""

TERMINAL_HEALTH = f"""
    WITH marked AS (
        SELECT *, IF(utc > 0, utc, NULL) AS t,
            max(t) OVER (PARTITION BY taxi_id ORDER BY seq {_PRECEDING_ROWS_FRAME}) AS newest,
            nullif(t - lag(t) OVER (PARTITION BY taxi_id ORDER BY t), 0) AS gap
        FROM pings WHERE taxi_id IS NOT NULL)
    SELECT taxi_id, count(*) AS n_pings,
        count(*) FILTER (NOT {ON_GLOBE} OR lon = 0 AND lat = 0) AS n_no_fix,
        count(*) - count(t) AS n_no_time, count(t) - count(DISTINCT t) AS n_repeats,
        count(*) FILTER (t < newest) AS n_out_of_order, {percentile("gap")} AS median_interval_ms,
        count(*) FILTER (gap > 300000) AS n_silences
    FROM marked GROUP BY ALL"""
