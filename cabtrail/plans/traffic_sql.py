"""DuckDB SQL for fleet utilisation and traffic flow analysis."""

from cabtrail.plans.inputs_sql import HOUR, STEPS, TRACK, cell, label, percentile

TAXI_DAILY_UTILISATION = f"""
    WITH {STEPS}
    SELECT taxi_id, {label("utc")} AS day_label,
        sum(IF(passenger > 0, leg_ms, 0))::BIGINT AS occupied_ms,
        sum(IF(passenger > 0, 0, leg_ms))::BIGINT AS vacant_ms,
        sum(IF(passenger > 0, leg_m, 0)) AS occupied_m,
        sum(IF(passenger > 0, 0, leg_m)) AS vacant_m,
        occupied_ms / sum(leg_ms) AS occupied_share
    FROM legs WHERE passenger IS NOT NULL GROUP BY 1, 2"""

CONGESTION_BY_CELL = f"""
    WITH {TRACK},
    probes AS (
        SELECT {cell(6)} AS cell_id, {HOUR.format("utc")} AS hour_of_day, speed FROM track
        WHERE passenger > 0 AND speed BETWEEN 0 AND 200),
    hourly AS (
        SELECT cell_id, hour_of_day, count(*) AS n_points, avg(speed) AS mean_speed,
            {percentile("speed")} AS median_speed
        FROM probes GROUP BY ALL),
    free AS (SELECT cell_id, {percentile("speed", 85)} AS free_speed FROM probes GROUP BY ALL)
    SELECT *, median_speed / nullif(free_speed, 0) AS speed_ratio
    FROM hourly JOIN free USING (cell_id)"""

CELL_PYRAMID = f"""
    WITH {TRACK},
    levels AS (
        SELECT left(cell, n) AS cell_id, n::INTEGER AS cell_length, count(*) AS n_points,
            count(*) FILTER (passenger > 0) AS n_occupied, count(DISTINCT taxi_id) AS n_taxis
        FROM (SELECT *, {cell(8)} AS cell FROM track), range(4, 9) lengths(n) GROUP BY ALL)
    SELECT child.*, child.n_points / parent.n_points AS parent_share
    FROM levels child LEFT JOIN levels parent ON parent.cell_id = child.cell_id[:-2]"""

CELL_MOVES = f"""
    WITH {STEPS}
    SELECT *, {cell(6)} AS from_cell, {cell(6, "next_lon", "next_lat")} AS to_cell FROM legs
    WHERE from_cell != to_cell"""

CELL_TRANSITIONS = f"""
    SELECT from_cell, to_cell, count(*) AS n_moves, count(DISTINCT taxi_id) AS n_taxis,
        sum(leg_m) / (sum(leg_ms) / 1000) AS speed_mps,
        count(*) / sum(count(*)) OVER (PARTITION BY from_cell) AS move_share
    FROM ({CELL_MOVES}) GROUP BY from_cell, to_cell"""
