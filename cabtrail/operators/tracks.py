"""Tracks: a taxi's points in time order, one per timestamp.

No operator here sorts a whole track in one task. Tracks are partitioned into time slices. With
one point per timestamp, slice size is bounded even for a skewed id shared by many terminals.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lead, lit, struct, when

from cabtrail.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS
from cabtrail.functions.geo import CITY_BBOX, BoundingBox, distance_m
from cabtrail.functions.tiles import explode_range
from cabtrail.operators.ordered import with_running_aggregates, previous
from cabtrail.operators.winners import get_latest_per_key

SLICE_MS = 3 * HOUR_MS
MAX_GAP_MS = 300 * SECOND_MS
MAX_SPEED_MPS = 50


def deduplicate_pings(pings: DataFrame) -> DataFrame:
    """Keep the last ping to arrive for each taxi and timestamp."""
    return get_latest_per_key(pings, ["taxi_id", "utc"])


def time_slice() -> Column:
    """Return the index of the time slice containing ``utc``."""
    return expr(f"utc DIV {SLICE_MS}")


def with_track_window_columns(
    track: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    lookback_ms: int = 0,
    lookahead_ms: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``lookback_ms`` back and ``lookahead_ms`` ahead.

    Points near a slice boundary are replicated into the adjacent slice, so one shuffle suffices.
    The window may or may not include points beyond these limits. Timestamps must be positive.
    """
    slice_ms = max(SLICE_MS, 10 * (lookback_ms + lookahead_ms))
    primary_slice = f"utc DIV {slice_ms}"
    offset = f"utc % {slice_ms}"
    slice_ids = expr(f"""sequence(
        {primary_slice} - IF({offset} < {lookahead_ms}, 1, 0),
        {primary_slice} + IF({offset} >= {slice_ms - lookback_ms}, 1, 0))""")
    window = Window.partitionBy("taxi_id", "_slice").orderBy("utc")
    return (
        track.withColumn("_slice", explode(slice_ids))
        .withColumns(build_columns(window))
        .filter(f"_slice = {primary_slice}")
        .drop("_slice")
    )


def neighbour_columns(
    window: WindowSpec,
    offset: int,
    prefix: str,
    columns: tuple[str, ...],
    reach_ms: int,
) -> dict[str, Column]:
    """Return ``utc`` and ``columns`` from ``offset`` rows ahead, or null beyond ``reach_ms``."""
    is_in_range = (
        F.abs(lead("utc", offset).over(window) - col("utc").cast("double")) <= reach_ms
    )
    return {
        f"{prefix}{name}": when(is_in_range, lead(name, offset).over(window))
        for name in ("utc", *columns)
    }


def with_previous(
    track: DataFrame, *columns: str, reach_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Add ``prev_utc`` and ``prev_<column>`` from the previous point, if within ``reach_ms``."""
    return with_track_window_columns(
        track,
        lambda window: neighbour_columns(window, -1, "prev_", columns, reach_ms),
        reach_ms,
    )


def with_next(track: DataFrame, *columns: str, reach_ms: int = MAX_GAP_MS) -> DataFrame:
    """Add ``next_utc`` and ``next_<column>`` from the next point, if within ``reach_ms``."""
    return with_track_window_columns(
        track,
        lambda window: neighbour_columns(window, 1, "next_", columns, reach_ms),
        0,
        reach_ms,
    )


def with_neighbours(
    track: DataFrame, *columns: str, reach_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Add the columns of both ``with_previous`` and ``with_next`` in one shuffle."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        prev_columns = neighbour_columns(window, -1, "prev_", columns, reach_ms)
        return prev_columns | neighbour_columns(window, 1, "next_", columns, reach_ms)

    return with_track_window_columns(track, build_columns, reach_ms, reach_ms)


def filter_drivable_steps(steps: DataFrame) -> DataFrame:
    """Add ``leg_m`` and ``leg_ms`` for each step to a ``next_`` point; keep feasible speeds."""
    legs = steps.withColumns(
        {"leg_m": distance_m("", "next_"), "leg_ms": expr("next_utc - utc")}
    )
    return legs.filter(f"leg_m / (leg_ms / {SECOND_MS}) <= {MAX_SPEED_MPS}")


def build_legs(track: DataFrame) -> DataFrame:
    """Pair consecutive points that are close enough in time and space to have been driven."""
    return filter_drivable_steps(with_next(track, "lon", "lat"))


def flag_spikes(track: DataFrame, box: BoundingBox = CITY_BBOX) -> DataFrame:
    """Add ``is_spike``: the implied speeds to and from the point both exceed ``MAX_SPEED_MPS``."""
    # Given more time than this, a taxi can get anywhere in the box.
    reach_ms = int(box.span_m / MAX_SPEED_MPS + 1) * SECOND_MS

    def exceeds_max_speed(prefix: str) -> Column:
        seconds = expr(f"abs({prefix}utc - utc) / {SECOND_MS}")
        return distance_m(prefix) / seconds > MAX_SPEED_MPS

    is_spike = coalesce(
        exceeds_max_speed("prev_") & exceeds_max_speed("next_"), lit(False)
    )
    neighbours = with_neighbours(track, "lon", "lat", reach_ms=reach_ms)
    return neighbours.select(*track.columns, is_spike.alias("is_spike"))


def with_step_distance(track: DataFrame) -> DataFrame:
    """Add ``step_m``, the distance from the taxi's previous point, regardless of the time gap."""
    paired = with_running_aggregates(
        track, ["taxi_id"], ["utc"], earlier=previous(struct("lon", "lat"))
    )
    return paired.withColumn("step_m", distance_m("earlier.")).drop("earlier")


def interpolate(
    column: str, time_col: str, before: str = "", after: str = "next_"
) -> Column:
    """Linearly interpolate ``column`` at ``time_col`` between two points, given by prefix."""
    fraction = f"({time_col} - {before}utc) / ({after}utc - {before}utc)"
    interpolated = (
        f"{before}{column} + ({after}{column} - {before}{column}) * ({fraction})"
    )
    return expr(f"IF({time_col} = {before}utc, {before}{column}, {interpolated})")


def resample(track: DataFrame, step_ms: int = MINUTE_MS) -> DataFrame:
    """Resample each track at multiples of ``step_ms`` (``tick``). Long gaps are not filled."""
    first_step = f"(utc - 1) DIV {step_ms} + 1"
    last_step = f"coalesce(next_utc - 1, utc) DIV {step_ms}"
    ticks = (
        with_next(track, "lon", "lat")
        .withColumn("step", explode_range(first_step, last_step))
        .withColumn("tick", col("step") * step_ms)
    )
    return ticks.select(
        "taxi_id",
        "tick",
        interpolate("lon", "tick").alias("lon"),
        interpolate("lat", "tick").alias("lat"),
        "passenger",
    )
