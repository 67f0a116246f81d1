"""Detect taxi ids shared by multiple vehicles and split their pings into separate tracks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, cos, count, count_if, expr, lit, sin

from cabtrail.functions.geo import (
    distance_m,
    valid_heading_rad,
    valid_speed_mps,
    project_to_xy,
)
from cabtrail.operators import tracks
from cabtrail.operators.graphs import find_chain_heads
from cabtrail.operators.successors import find_best_successors
from cabtrail.operators.winners import first_per_key
from cabtrail.scratch import release, restage, stage

_FIX_COLUMNS = ["taxi_id", "utc", "lon", "lat"]

# A terminal reports every 15 to 60 s, and may miss a report.
_TYPICAL_STEP_S = 65
_MAX_STEP_S = 130

# Gating distance (m) and maximum time step (s) for each linking pass.
_LINK_PASSES = ((100, _TYPICAL_STEP_S), (400, _TYPICAL_STEP_S), (1_500, _MAX_STEP_S))


def find_shared_ids(
    pings: DataFrame, min_jumps: int = 10, min_jump_ratio: float = 0.25
) -> DataFrame:
    """Find the ids with too many position jumps in any one time slice to be a single vehicle."""
    steps = tracks.with_next(tracks.deduplicate_pings(pings), "lon", "lat")
    is_jump = distance_m("", "next_") > expr(
        f"{tracks.MAX_SPEED_MPS} * (next_utc - utc) / 1000"
    )
    return (
        steps.groupBy("taxi_id", tracks.time_slice())
        .agg(count_if(is_jump).alias("n_jumps"), count("next_utc").alias("n_steps"))
        .filter(f"n_jumps >= {min_jumps} AND n_jumps >= {min_jump_ratio} * n_steps")
        .select("taxi_id")
        .distinct()
    )


def assign_track_ids(pings: DataFrame) -> DataFrame:
    """Label each ping with ``is_shared_id`` and ``track_id``, the ``seq`` of its track's first ping.

    An unshared id forms a single track. For a shared id, each GPS fix is linked to the later fix
    that best matches its motion, so every track is physically plausible. A vehicle that stops
    reporting for minutes cannot be re-identified and starts a new track.
    """
    shared_ids = stage(find_shared_ids(pings))
    shared_pings = pings.join(shared_ids, "taxi_id", "left_semi")
    speed = valid_speed_mps()
    heading = valid_heading_rad()
    fixes = stage(
        first_per_key(shared_pings, _FIX_COLUMNS).select(
            *_FIX_COLUMNS,
            *project_to_xy(),
            col("seq").alias("node"),
            expr("utc / 1000 AS t"),
            heading.alias("heading"),
            coalesce(speed * sin(heading), lit(0.0)).alias("vx"),
            coalesce(speed * cos(heading), lit(0.0)).alias("vy"),
        )
    )
    labels = fixes.join(
        find_chain_heads(_link_fixes(fixes.drop("utc", "lon", "lat"))), "node", "left"
    )
    shared_tracks = shared_pings.join(labels, _FIX_COLUMNS).selectExpr(
        "seq", *_FIX_COLUMNS, "true AS is_shared_id", "coalesce(head, node) AS track_id"
    )
    unshared_pings = pings.join(shared_ids, "taxi_id", "left_anti")
    track_ids = stage(
        unshared_pings.groupBy("taxi_id").agg(F.min("seq").alias("track_id"))
    )
    unshared_tracks = unshared_pings.join(track_ids, "taxi_id").selectExpr(
        "seq", *_FIX_COLUMNS, "false", "track_id"
    )
    return shared_tracks.union(unshared_tracks)


def _link_fixes(fixes: DataFrame) -> DataFrame:
    """Build edges from fixes to their successors, with at most one in and one out per fix.

    The first pass uses a short time step and a small gating distance, which yields few candidates
    even in dense areas. Later passes relax the limits for unlinked fixes. The passes are constant,
    so each link depends only on nearby fixes.
    """
    unlinked = fixes.selectExpr("*", "true AS is_end", "true AS is_start")
    links = []
    for gate_m, max_step_s in _LINK_PASSES:
        if links:
            unlinked = _get_unlinked_fixes(unlinked, links[-1])
        links.append(find_best_successors(unlinked, gate_m, max_step_s))
    release(unlinked)
    return reduce(lambda a, b: a.union(b), links)


def _get_unlinked_fixes(fixes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the fixes still missing a successor or a predecessor after applying ``links``."""
    link_flags = (
        links.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
        .groupBy("node")
        .agg(
            expr("bool_or(leaves) AS has_next"),
            expr("bool_or(NOT leaves) AS has_previous"),
        )
    )
    unlinked = (
        fixes.join(link_flags, "node", "left")
        .withColumn("is_end", expr("is_end AND has_next IS NOT TRUE"))
        .withColumn("is_start", expr("is_start AND has_previous IS NOT TRUE"))
        .filter("is_end OR is_start")
    )
    return restage(unlinked.select(fixes.columns), fixes)
