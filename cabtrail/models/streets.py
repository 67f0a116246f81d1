"""Infer a street network from the fleet's positions and headings.

The map is overlaid with evenly spaced grid lines (gates) on both axes. Each moving ping is
projected along its heading onto the nearest gate, and each density peak along a gate becomes a
centre-line point. Only that aggregation reads the pings; later steps scale with the street network,
not with the fleet.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lead, struct

from cabtrail.functions.geo import (
    unproject_to_lon_lat,
    valid_heading_rad,
    valid_speed_mps,
    project_to_xy,
)
from cabtrail.functions.tiles import explode_tiles, tile_index
from cabtrail.operators.joins import join_nearby
from cabtrail.scratch import stage

GATE_SPACING_M = 100
SNAP_M = 30

_MIN_SPEED_MPS = 2
_BIN_M = 10
# Minimum separation, in bins, needed to distinguish parallel streets.
_PEAK_BINS = 4
_MIN_PINGS = 2
# A peak below this fraction of a nearby street's count is treated as GPS noise from that street.
_OUTLIER_FRACTION = 0.02
_OUTLIER_BINS = 12
# A link may skip up to two gates that have no pings.
_MAX_LINK_M = 3.5 * GATE_SPACING_M
_JUNCTION_M = 20
_SNAP_TILE_M = 100


def infer_links(track: DataFrame) -> DataFrame:
    """Return the straight segments of all centre lines, from ``from_node`` to ``to_node``.

    Segments are split where streets cross or meet. Such a node is flagged as a junction and shared
    by all its segments, so the result is a routable graph.
    """
    links = stage(_link_centre_points(stage(_find_centre_points(track))))
    endpoints = links.selectExpr(
        "link",
        "stack(2, 0D, node, x, y, 1D, end_node, x + dx, y + dy) AS (along, node, x, y)",
        "false AS is_junction",
    ).filter("node IS NOT NULL")
    node_cols = ("node", "x", "y", "is_junction")
    link_window = Window.partitionBy("link").orderBy("along", "is_junction")
    return (
        endpoints.unionByName(_merge_nearby_crossings(stage(_find_crossings(links))))
        .select(
            *[col(name).alias(f"from_{name}") for name in node_cols],
            *[lead(name).over(link_window).alias(f"to_{name}") for name in node_cols],
        )
        .filter("to_node != from_node")
        .distinct()
        .selectExpr("xxhash64(from_node, to_node) AS link_id", "*")
    )


def snap_to_links(track: DataFrame, links: DataFrame) -> DataFrame:
    """Return each point's nearest link and snapped position; null if none is within ``SNAP_M``."""
    tiled = links
    for axis in "xy":
        endpoints = f"from_{axis}, to_{axis}"
        nearby_tiles = explode_tiles(
            f"least({endpoints}) - {SNAP_M}",
            f"greatest({endpoints}) + {SNAP_M}",
            _SNAP_TILE_M,
        )
        tiled = tiled.withColumn(f"tile_{axis}", nearby_tiles)
    line_sql = "struct(link_id, from_x AS x, from_y AS y, to_x - from_x AS dx, to_y - from_y AS dy)"
    spatial_index = stage(
        tiled.groupBy("tile_x", "tile_y").agg(
            expr(f"collect_list({line_sql}) AS lines")
        )
    )

    projection_sql = "((x - l.x) * l.dx + (y - l.y) * l.dy) / greatest(l.dx * l.dx + l.dy * l.dy, 1e-9)"
    nearest_sql = f"""array_min(transform(
        transform(lines, l -> (l AS l, least(greatest({projection_sql}, 0), 1) AS t)),
        f -> struct(
            hypot(f.l.x + f.t * f.l.dx - x, f.l.y + f.t * f.l.dy - y) AS offset_m,
            f.l.link_id AS link_id,
            f.l.x + f.t * f.l.dx AS snapped_x,
            f.l.y + f.t * f.l.dy AS snapped_y)))"""
    point_cols = "taxi_id", "utc", "lon", "lat"
    return (
        track.select(*point_cols, *project_to_xy())
        .withColumns({f"tile_{axis}": tile_index(axis, _SNAP_TILE_M) for axis in "xy"})
        .join(spatial_index, ["tile_x", "tile_y"], "left")
        .selectExpr(
            *point_cols,
            f"inline_outer(filter(array({nearest_sql}), n -> n.offset_m <= {SNAP_M}))",
        )
        .select(*point_cols, "link_id", *unproject_to_lon_lat("snapped_"), "offset_m")
    )


def summarize_links(links: DataFrame, snapped: DataFrame) -> DataFrame:
    """Return each link in lon/lat with its length, snapped point count and mean offset."""
    link_stats = snapped.groupBy("link_id").agg(
        count("*").alias("n_points"), avg("offset_m").alias("mean_offset_m")
    )
    return links.join(link_stats, "link_id", "left").select(
        "link_id",
        "from_node",
        *unproject_to_lon_lat("from_"),
        "from_is_junction",
        "to_node",
        *unproject_to_lon_lat("to_"),
        "to_is_junction",
        expr("hypot(to_x - from_x, to_y - from_y) AS length_m"),
        expr("coalesce(n_points, 0) AS n_points"),
        "mean_offset_m",
    )


def _find_centre_points(track: DataFrame) -> DataFrame:
    """Find where streets cross gates: ``node``, ``x``, ``y`` and street orientation (``axis``)."""
    bins = (
        track.filter(valid_speed_mps() >= _MIN_SPEED_MPS)
        .select(*project_to_xy(), valid_heading_rad().alias("heading"))
        .filter("heading IS NOT NULL")
        .selectExpr(
            "heading",
            "abs(tan(heading)) > 1 AS runs_east",
            f"floor(IF(runs_east, x, y) / {GATE_SPACING_M} + 0.5) * {GATE_SPACING_M} AS gate",
            "IF(runs_east, y + (gate - x) / tan(heading), x + (gate - y) * tan(heading)) AS across",
        )
        .groupBy("runs_east", "gate", tile_index("across", _BIN_M).alias("bin"))
        .agg(
            count("*").alias("n"),
            F.sum("across").alias("across"),
            # Double the heading so that opposite directions of travel map to the same angle.
            expr("sum(sin(2 * heading)) AS sines"),
            expr("sum(cos(2 * heading)) AS cosines"),
        )
    )

    def make_bin_window(n_bins: int):
        return (
            Window.partitionBy("runs_east", "gate")
            .orderBy("bin")
            .rangeBetween(-n_bins, n_bins)
        )

    peak_height = struct(F.sum("n").over(make_bin_window(1)), col("n"), col("bin"))
    rolling_sums = {
        name: F.sum(name).over(make_bin_window(2))
        for name in ("n", "across", "sines", "cosines")
    }
    return (
        bins.withColumns({"height": peak_height} | rolling_sums)
        .withColumn(
            "is_peak",
            col("height") == F.max("height").over(make_bin_window(_PEAK_BINS)),
        )
        .withColumn("strongest", F.max("n").over(make_bin_window(_OUTLIER_BINS)))
        .filter(
            f"is_peak AND n >= greatest({_MIN_PINGS}, {_OUTLIER_FRACTION} * strongest)"
        )
        .selectExpr(
            "xxhash64(runs_east, gate, bin) AS node",
            "IF(runs_east, gate, across / n) AS x",
            "IF(runs_east, across / n, gate) AS y",
            "atan2(sines, cosines) / 2 AS axis",
        )
    )


def _link_centre_points(points: DataFrame) -> DataFrame:
    """Link each ``node`` to the nearest collinear point on each side, at offset ``dx``, ``dy``.

    An unmatched side gets a stub with a null ``end_node``, to intersect any street it may end at.
    """
    is_collinear = " AND ".join(
        f"abs(dx * cos({axis}) - dy * sin({axis})) <= {_BIN_M} + 0.15 * hypot(dx, dy)"
        for axis in ("axis", "other_axis")
    )
    nearest = (
        join_nearby(points, points, {"x": _MAX_LINK_M, "y": _MAX_LINK_M})
        .selectExpr("*", "other_x - x AS dx", "other_y - y AS dy")
        .filter(
            f"node != other_node AND abs(cos(axis - other_axis)) > 0.9 AND {is_collinear}"
        )
        .groupBy(
            "node", expr("IF(dx * sin(axis) + dy * cos(axis) > 0, 1, -1)").alias("side")
        )
        .agg(expr("min(struct(hypot(dx, dy), other_node, dx, dy)) AS next"))
    )
    next_gate_distance = (
        f"side * {GATE_SPACING_M} / greatest(abs(sin(axis)), abs(cos(axis)))"
    )
    directed_links = (
        points.selectExpr("*", "explode(array(-1, 1)) AS side")
        .join(nearest, ["node", "side"], "left")
        .selectExpr(
            "node",
            "next.other_node AS end_node",
            "x",
            "y",
            f"coalesce(next.dx, sin(axis) * {next_gate_distance}) AS dx",
            f"coalesce(next.dy, cos(axis) * {next_gate_distance}) AS dy",
            "xxhash64(sort_array(array(node, coalesce(end_node, side)))) AS link",
        )
    )
    # Deduplicate, since most links are found from both endpoints.
    canonical_link = expr("min(struct(node, end_node, x, y, dx, dy)) AS once")
    return directed_links.groupBy("link").agg(canonical_link).select("link", "once.*")


def _find_crossings(links: DataFrame) -> DataFrame:
    """Find crossings of 30 degrees or more, with their position and fraction ``along`` the link."""
    midpoints = links.selectExpr(
        "*", "x + dx / 2 AS middle_x", "y + dy / 2 AS middle_y"
    )
    cross_product = "(dx * other_dy - dy * other_dx)"
    return (
        join_nearby(
            midpoints, midpoints, {"middle_x": _MAX_LINK_M, "middle_y": _MAX_LINK_M}
        )
        .filter(
            f"abs({cross_product}) > 0.5 * hypot(dx, dy) * hypot(other_dx, other_dy)"
        )
        .selectExpr(
            "*",
            f"try_divide((other_x - x) * other_dy - (other_y - y) * other_dx, {cross_product}) AS along",
            f"try_divide((other_x - x) * dy - (other_y - y) * dx, {cross_product}) AS other_along",
        )
        .filter("least(along, other_along) > 0 AND greatest(along, other_along) < 1")
        .selectExpr(
            "link",
            "along",
            "xxhash64(least(link, other_link), greatest(link, other_link)) AS node",
            "x + along * dx AS x",
            "y + along * dy AS y",
        )
    )


def _merge_nearby_crossings(crossings: DataFrame) -> DataFrame:
    """Convert crossings to junctions, merging those a few metres apart due to overlapping links."""
    nodes = crossings.groupBy("node").agg(F.min("x").alias("x"), F.min("y").alias("y"))
    junctions = (
        join_nearby(nodes, nodes, {"x": _JUNCTION_M, "y": _JUNCTION_M})
        .groupBy("node")
        .agg(expr("min((other_node AS node, other_x AS x, other_y AS y)) AS junction"))
    )
    merged = crossings.join(junctions, "node")
    return merged.selectExpr("link", "along", "junction.*", "true AS is_junction")
