"""Data quality checks for the feed, terminals and stored segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    explode_outer,
    expr,
    isnull,
    min_by,
    sha2,
    unhex,
)

from cabtrail.functions import clock, geohash
from cabtrail.functions.geo import (
    CITY_BBOX,
    BoundingBox,
    is_valid_position,
    is_valid_position_sql,
)
from cabtrail.operators import segments
from cabtrail.operators.ordered import max_before, with_running_aggregates, previous
from cabtrail.operators.percentiles import histogram, compute_percentiles
from cabtrail.operators.segments import SegmentShape
from cabtrail.operators.tracks import MAX_GAP_MS
from cabtrail.operators.winners import get_current_entries
from cabtrail.scratch import stage


def feed_health(
    parsed: DataFrame,
    bbox: BoundingBox = CITY_BBOX,
    max_delay_ms: int = 2 * clock.MINUTE_MS,
) -> DataFrame:
    """Report volume, invalid lines, resends, coverage and delay per half hour of ``received_at``."""
    key = ["window_start"]
    messages = stage(
        parsed.select(
            clock.window_start(clock.HALF_HOUR_MS, "unix_millis(received_at)").alias(
                *key
            ),
            isnull("error").alias("is_valid"),
            bbox.contains().alias("in_city"),
            expr("unix_millis(received_at) - utc AS delay_ms"),
            "seq",
            unhex(sha2("line", 256)).alias("digest"),
            "taxi_id",
        )
    )
    counts = messages.groupBy(*key).agg(
        count("*").alias("n_messages"),
        expr("count_if(NOT is_valid) AS n_invalid"),
        expr("count_if(is_valid AND in_city) AS n_in_city"),
        expr("count(DISTINCT IF(is_valid, taxi_id, NULL)) AS n_taxis"),
        expr(f"count_if(is_valid AND delay_ms > {max_delay_ms}) AS n_delayed"),
    )
    valid_messages = messages.filter("is_valid")
    first_seen_counts = (
        valid_messages.groupBy("digest")
        .agg(min_by("window_start", "seq").alias("window_start"))
        .groupBy(*key)
        .agg(count("*").alias("n_new"))
    )
    delays = compute_percentiles(
        histogram(valid_messages, key, "delay_ms"), key, "delay_ms", median_delay_ms=50
    )
    return (
        counts.join(first_seen_counts, key, "left")
        .join(delays, key, "left")
        .selectExpr(
            "window_start",
            "n_messages",
            "n_invalid",
            "n_messages - n_invalid - coalesce(n_new, 0) AS n_resent",
            "n_in_city",
            "n_taxis",
            "n_delayed",
            "median_delay_ms",
        )
    )


def terminal_health(pings: DataFrame) -> DataFrame:
    """Report data quality metrics per taxi.

    Covers missing GPS fixes and timestamps, duplicate and out-of-order timestamps, the median
    reporting interval and long reporting gaps.
    """
    key = ["taxi_id"]
    no_fix = (~is_valid_position() | expr("lon = 0 AND lat = 0")).alias("no_fix")
    pings = stage(
        pings.filter("taxi_id IS NOT NULL").select("taxi_id", "seq", "utc", no_fix)
    )
    counts = pings.groupBy(*key).agg(
        count("*").alias("n_pings"),
        count_if("no_fix").alias("n_no_fix"),
        expr("count_if((utc > 0) IS NOT TRUE) AS n_no_time"),
    )
    timestamped_pings = pings.filter("utc > 0").select("taxi_id", "seq", "utc")
    out_of_order_counts = (
        with_running_aggregates(
            timestamped_pings, key, ["seq"], newest=max_before("utc")
        )
        .groupBy(*key)
        .agg(expr("count_if(utc < newest) AS n_out_of_order"))
    )
    # Duplicate timestamps produce zero gaps regardless of arrival order and are excluded.
    gaps = (
        with_running_aggregates(
            timestamped_pings, key, ["utc", "seq"], earlier=previous("utc")
        )
        .selectExpr("taxi_id", "utc - earlier AS gap_ms")
        .filter("gap_ms > 0")
    )
    interval_stats = compute_percentiles(
        histogram(gaps, key, "gap_ms"),
        key,
        "gap_ms",
        "sum(n) AS n_gaps",
        f"sum(IF(gap_ms > {MAX_GAP_MS}, n, 0)) AS n_silences",
        median_interval_ms=50,
    )
    return (
        counts.join(out_of_order_counts, key, "left")
        .join(interval_stats, key, "left")
        .selectExpr(
            *counts.columns,
            "greatest(n_pings - n_no_time - 1 - coalesce(n_gaps, 0), 0) AS n_repeats",
            "coalesce(n_out_of_order, 0) AS n_out_of_order",
            "median_interval_ms",
            "coalesce(n_silences, 0) AS n_silences",
        )
    )


def audit_segments(
    writes: DataFrame, shape: SegmentShape = SegmentShape()
) -> DataFrame:
    """Count invalid, mis-keyed, out-of-order and duplicate points per current exported segment."""
    valid_points_sql = (
        f"filter(points, p -> p.utc > 0 AND {is_valid_position_sql('p.lon', 'p.lat')})"
    )
    current_segments = (
        get_current_entries(writes, segments.SEGMENT_KEY)
        .selectExpr(
            *segments.SEGMENT_KEY,
            "CAST(coalesce(array_size(points), 0) AS BIGINT) AS n_points",
            f"coalesce({valid_points_sql}, array()) AS usable",
        )
        .selectExpr(
            "*",
            "size(filter(usable, (p, i) -> p.utc < get(usable, i - 1).utc)) AS n_backward",
            "size(usable) - size(array_distinct(usable.utc)) AS n_repeated",
        )
    )
    points = current_segments.withColumn("point", explode_outer("usable")).withColumn(
        "window_start", clock.window_start(shape.window_ms, "point.utc")
    )
    cell = geohash.cell(shape.cell_length, "point.lon", "point.lat")
    return points.groupBy(*segments.SEGMENT_KEY, "n_points").agg(
        expr("n_points - count(point) AS n_unusable"),
        expr("count(point) - count_if(point.taxi_id = taxi_id) AS n_wrong_taxi"),
        count_if(
            clock.format_timestamp("window_start") != expr("left(code, 14)")
        ).alias("n_wrong_window"),
        count_if(cell != expr("substr(code, 15)")).alias("n_wrong_cell"),
        F.max("n_backward").cast("bigint").alias("n_backward"),
        F.max("n_repeated").cast("bigint").alias("n_repeated"),
    )
