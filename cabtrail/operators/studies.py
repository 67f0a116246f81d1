"""What-if analyses for tuning the segment job's window size, cell length and watermark delay."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, lit, when

from cabtrail.functions import clock, geohash
from cabtrail.functions.geo import STRIP_BBOX, BoundingBox
from cabtrail.operators.ordered import max_before, with_running_aggregates
from cabtrail.operators.percentiles import histogram, compute_percentiles
from cabtrail.operators.segments import SegmentShape
from cabtrail.scratch import stage

# A task's hash tables hold this many segments in about 100 MB.
_SEGMENTS_PER_TASK = 500_000
_MAX_TASKS = 100_000


def compute_segment_sizes(
    pings: DataFrame,
    window_minutes: Sequence[int] = (5, 10, 30, 60, 120),
    cell_lengths: Sequence[int] = (4, 6, 8),
    segments_per_task: int = _SEGMENTS_PER_TASK,
) -> DataFrame:
    """Compute segment size stats and peak pings per window for each window size and cell length.

    Pings are shuffled once, at the coarsest grain, so every combination aggregates locally.
    A ping can start a segment in each combination, so the partition count is chosen to keep at
    most about ``segments_per_task`` segments in memory per task. Adaptive query execution cannot
    do this because it only sees the pings before they are exploded.
    """
    tick_minutes = math.gcd(*window_minutes)
    span_minutes = math.lcm(*window_minutes)
    minute = expr(f"utc DIV {tick_minutes * clock.MINUTE_MS} * {tick_minutes}").alias(
        "minute"
    )
    cell_cols = [
        geohash.cell_index(length).alias(f"cell_{length}") for length in cell_lengths
    ]
    stack_args = ", ".join(f"{length}, cell_{length}" for length in cell_lengths)
    partition_keys = ["taxi_id", f"cell_{min(cell_lengths)}", "span"]
    group_keys = ["window_minutes", "cell_length"]
    tick_counts = stage(pings.groupBy(minute).count())
    n_pings = tick_counts.agg(F.sum("count")).first()[0] or 0
    max_segments = n_pings * len(window_minutes) * len(cell_lengths)
    n_tasks = min(max_segments // segments_per_task + 1, _MAX_TASKS)

    def explode_windows(df: DataFrame) -> DataFrame:
        df = df.withColumn("window_minutes", explode(lit(list(window_minutes))))
        return df.withColumn("window", expr("minute DIV window_minutes"))

    sizes = (
        pings.select("taxi_id", minute, *cell_cols)
        .withColumn("span", expr(f"minute DIV {span_minutes}"))
        .repartition(n_tasks, *partition_keys)
        .selectExpr(
            "*", f"stack({len(cell_lengths)}, {stack_args}) AS (cell_length, cell)"
        )
        .transform(explode_windows)
        .groupBy(*partition_keys, *group_keys, "cell", "window")
        .agg(count("*").alias("size"))
    )
    size_stats = compute_percentiles(
        histogram(sizes, group_keys, "size"),
        group_keys,
        "size",
        "sum(n) AS n_segments",
        "sum(n * size) / sum(n) AS mean_points",
        p99_points=99,
        max_points=100,
    )
    peaks = (
        explode_windows(tick_counts)
        .groupBy("window_minutes", "window")
        .agg(F.sum("count").alias("size"))
        .groupBy("window_minutes")
        .agg(F.max("size").alias("peak_window_points"))
    )
    return size_stats.join(peaks, "window_minutes")


def compute_late_data_loss(
    pings: DataFrame,
    delays_s: Sequence[int] = (0, 30, 120, 600, 3600),
    box: BoundingBox = STRIP_BBOX,
    shape: SegmentShape = SegmentShape(),
) -> DataFrame:
    """Count the pings and segments in ``box`` that a stream would drop at each watermark delay.

    All ``pings`` advance the watermark, including those outside the box.
    """
    arrivals = stage(
        pings.select(
            "seq",
            "utc",
            when(box.contains(), col("taxi_id")).alias("taxi_id"),
            geohash.cell_index(shape.cell_length).alias("cell"),
        )
    )
    segment_counts = (
        with_running_aggregates(arrivals, [], ["seq"], front=max_before("utc"))
        .filter("taxi_id IS NOT NULL")
        .withColumn("window_end", clock.window_start(shape.window_ms) + shape.window_ms)
        .groupBy("window_end", "cell", "taxi_id")
        .agg(
            count("*").alias("n"),
            *[
                expr(f"count_if(front - utc > {s * 1000}) AS behind_{s}")
                for s in delays_s
            ],
            *[
                expr(f"count_if(front - window_end >= {s * 1000}) AS lost_{s}")
                for s in delays_s
            ],
        )
    )
    outcomes = ", ".join(f"""struct(
            {s} AS delay_s,
            coalesce(sum(n), 0) AS n_pings,
            coalesce(sum(behind_{s}), 0) AS n_behind,
            coalesce(sum(lost_{s}), 0) AS n_dropped,
            count_if(lost_{s} > 0) AS n_segments_hit,
            count_if(lost_{s} = n) AS n_segments_lost)""" for s in delays_s)
    return segment_counts.selectExpr(f"array({outcomes}) AS outcomes").select(
        inline("outcomes")
    )
