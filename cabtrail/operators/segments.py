"""Group pings into segments, one per taxi, geohash cell and time window.

A segment is keyed by ``code`` (window start followed by cell) and ``taxi_id``. Its points are stored
in pages of at most ``PAGE_POINTS``, where ``first_pos`` is the position of the page's first point. A
single taxi never fills a page, but an id shared by thousands of terminals would not fit in one row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from cabtrail.functions import clock, geohash, text
from cabtrail.functions.geo import is_valid_position
from cabtrail.operators.joins import semi_join
from cabtrail.operators.ordered import with_position
from cabtrail.operators.winners import get_current_entries
from cabtrail.schemas import PING_COLUMNS
from cabtrail.scratch import stage

SEGMENT_KEY = ["code", "taxi_id"]
PAGE_POINTS = 10_000


@dataclass(frozen=True)
class SegmentShape:
    """The spatial and temporal resolution of a segment."""

    cell_length: int = geohash.COARSE_PRECISION
    window_ms: int = clock.HALF_HOUR_MS


def key_points_by_segment(
    pings: DataFrame, shape: SegmentShape = SegmentShape(), zone: str = clock.UTC
) -> DataFrame:
    """Return each ping as a ``point`` struct with its segment key."""
    bucketed = pings.withColumns(
        {
            "cell_id": geohash.cell(shape.cell_length),
            "window_start": clock.window_start(shape.window_ms),
        }
    )
    return bucketed.select(
        concat(clock.format_timestamp("window_start", zone), "cell_id").alias("code"),
        "taxi_id",
        "seq",
        struct(*PING_COLUMNS, "cell_id", "seq").alias("point"),
    )


def build_segments(
    pings: DataFrame,
    shape: SegmentShape = SegmentShape(),
    zone: str = clock.UTC,
    page_points: int = PAGE_POINTS,
) -> DataFrame:
    """Build the pages of every segment, with pings in arrival order and duplicates retained."""
    return paginate(
        with_position(key_points_by_segment(pings, shape, zone), SEGMENT_KEY, ["seq"]),
        page_points,
    )


def paginate(points: DataFrame, page_points: int = PAGE_POINTS) -> DataFrame:
    """Group rows of ``pos`` and ``point`` into pages."""
    first_pos = expr(f"pos - (pos - 1) % {page_points}").alias("first_pos")
    sorted_points = sort_array(collect_list(struct("pos", "point")))
    return points.groupBy(*SEGMENT_KEY, first_pos).agg(
        sorted_points["point"].alias("points")
    )


def explode_segment_points(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per ``point``, with its position ``pos`` in the segment."""
    exploded = pages.select(
        *SEGMENT_KEY, "first_pos", posexplode("points").alias("offset", "point")
    )
    return exploded.selectExpr(*SEGMENT_KEY, "first_pos + offset AS pos", "point")


def flatten_segment_points(pages: DataFrame) -> DataFrame:
    """Explode pages, flattening each point's sequence, time, coordinates and passenger value."""
    fields = [f"point.{name}" for name in ("seq", "utc", "lon", "lat", "passenger")]
    return explode_segment_points(pages).selectExpr(
        *SEGMENT_KEY, "int(pos) AS pos", *fields
    )


def paginate_exported_segments(writes: DataFrame) -> DataFrame:
    """Convert the current segments of an exported store to pages, with a null ``seq`` per point."""
    null_seq = lit(None).cast("bigint")
    return get_current_entries(writes, SEGMENT_KEY).select(
        *SEGMENT_KEY,
        lit(1).cast("bigint").alias("first_pos"),
        transform("points", lambda point: point.withField("seq", null_seq)).alias(
            "points"
        ),
    )


def get_segment_extents(pages: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each segment's point count and the timestamps of its first and last stored points."""
    return pages.groupBy(*SEGMENT_KEY, *extra_keys).agg(
        expr("sum(coalesce(array_size(points), 0)) AS n_points"),
        expr("min_by(try_element_at(points.utc, 1), first_pos) AS first_utc"),
        expr("max_by(try_element_at(points.utc, -1), first_pos) AS last_utc"),
    )


def get_segment_timelines(
    pages: DataFrame, shape: SegmentShape = SegmentShape()
) -> DataFrame:
    """Return one row per segment, with its point timestamps as a comma-separated string."""
    page_times = struct("first_pos", expr("array_join(points.utc, ',') AS times"))
    return pages.groupBy(*SEGMENT_KEY).agg(
        expr(f"right(code, {shape.cell_length}) AS cell_id"),
        F.min(clock.window_start(shape.window_ms, "points.utc[0]")).alias(
            "window_start"
        ),
        expr("sum(size(points.utc)) AS n_points"),
        array_join(sort_array(collect_list(page_times))["times"], ",").alias(
            "utc_list"
        ),
    )


def merge_points(
    pages: DataFrame,
    pings: DataFrame,
    shape: SegmentShape = SegmentShape(),
    zone: str = clock.UTC,
) -> DataFrame:
    """Upsert ``pings`` and return the points of the affected segments, numbered in time order.

    Points are deduplicated by timestamp. Incoming pings take precedence over stored points, then
    the latest arrival or highest stored position wins. ``origin`` records the surviving source.
    """
    incoming = key_points_by_segment(pings, shape, zone)
    stored = explode_segment_points(semi_join(pages, incoming, SEGMENT_KEY))
    candidates = incoming.selectExpr(
        *SEGMENT_KEY, "point", "true AS is_fresh", "seq AS rank"
    ).unionByName(
        stored.selectExpr(*SEGMENT_KEY, "point", "false AS is_fresh", "pos AS rank")
    )
    deduplicated = (
        candidates.filter("point.utc IS NOT NULL")
        .groupBy(*SEGMENT_KEY, col("point.utc").alias("utc"))
        .agg(
            expr("max_by(point, struct(is_fresh, rank)) AS point"),
            expr("IF(bool_or(is_fresh), 'feed', 'stored') AS origin"),
        )
    )
    return with_position(stage(deduplicated), SEGMENT_KEY, ["utc"])


def stitch_trajectories(writes: DataFrame) -> DataFrame:
    """Rebuild daily trajectories across cells and windows from an exported segment store.

    Points are deduplicated by taxi and timestamp, keeping the latest write and breaking ties by
    highest array index.
    """
    points = (
        get_current_entries(writes, SEGMENT_KEY)
        .select(*SEGMENT_KEY, "write_seq", posexplode("points").alias("place", "point"))
        .selectExpr(
            "* EXCEPT (point)", "point.utc", "point.lon", "point.lat", "point.speed"
        )
        .filter((col("utc") > 0) & is_valid_position())
    )
    deduplicated = (
        points.groupBy("taxi_id", "utc")
        .agg(
            expr(
                "max_by(struct(lon, lat, speed, code), struct(write_seq, place)) AS winner"
            )
        )
        .select(text.trajectory_id().alias("traj_id"), "utc", "winner.*")
    )
    return with_position(stage(deduplicated), ["traj_id"], ["utc"]).selectExpr(
        "traj_id", "utc", "CAST(pos AS INT) AS pos", "lon", "lat", "speed", "code"
    )
