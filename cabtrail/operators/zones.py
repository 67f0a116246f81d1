"""Point-in-polygon zone lookup using the even-odd rule, plus zone traffic and visit reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, count_distinct, explode, expr

from cabtrail.functions import clock
from cabtrail.functions.geo import CITY_BBOX, BoundingBox, is_valid_position_sql
from cabtrail.functions.tiles import explode_tiles, tile_index
from cabtrail.operators.runs import find_runs
from cabtrail.operators.tracks import with_previous
from cabtrail.scratch import stage

# About 400 m. A power of two keeps the tile arithmetic exact.
TILE_DEGREES = 2.0**-8


def build_zone_index(zones: DataFrame, box: BoundingBox = CITY_BBOX) -> DataFrame:
    """Build a spatial index from each map tile in ``box`` to the ``zones`` that overlap it.

    A zone that covers the whole tile needs no per-point test. Other zones store only the edges an
    eastward ray from the tile can cross, which are few even for rings with thousands of edges.
    Rings with fewer than three vertices or with invalid coordinates are dropped. The index is
    staged, so joins broadcast it only when it is small.
    """
    is_valid = f"size(ring) >= 3 AND forall(ring, v -> {is_valid_position_sql('v.lon', 'v.lat')})"
    edges = zones.filter(is_valid).selectExpr(
        "zone_id",
        """inline(zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)),
            (a, b) -> (a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2)))""",
    )
    south = f"greatest(least(y1, y2), {box.min_lat}D)"
    north = f"least(greatest(y1, y2), {box.max_lat}D)"
    west = f"greatest(west, {box.min_lon}D)"
    east = f"least(east, {box.max_lon}D)"
    tiles = (
        edges.withColumn("tile_y", explode_tiles(south, north, TILE_DEGREES))
        .groupBy("zone_id", "tile_y")
        .agg(
            expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
            expr("min(least(x1, x2)) AS west"),
            expr("max(greatest(x1, x2)) AS east"),
        )
        .withColumn("tile_x", explode_tiles(west, east, TILE_DEGREES))
        .withColumn(
            "edges",
            expr(
                f"filter(edges, e -> greatest(e.x1, e.x2) >= {_tiles_to_degrees_sql('tile_x')})"
            ),
        )
        .withColumn(
            "on_border",
            expr(
                f"exists(edges, e -> least(e.x1, e.x2) <= {_tiles_to_degrees_sql('tile_x + 1')})"
            ),
        )
        .filter(
            f"on_border OR {_point_in_polygon_sql('edges', _tiles_to_degrees_sql('tile_x + 0.5D'), _tiles_to_degrees_sql('tile_y + 0.5D'))}"
        )
    )
    entry = expr("struct(zone_id, IF(on_border, edges, NULL) AS edges)")
    return stage(
        tiles.groupBy("tile_x", "tile_y").agg(collect_list(entry).alias("zones"))
    )


def with_zone_ids(points: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``zone_ids``, the possibly empty list of the zones that contain each point."""
    matching_zones = f"filter(zones, z -> z.edges IS NULL OR {_point_in_polygon_sql('z.edges', 'lon', 'lat')})"
    tiled = points.withColumns(
        {
            "tile_x": tile_index("lon", TILE_DEGREES),
            "tile_y": tile_index("lat", TILE_DEGREES),
        }
    )
    return tiled.join(index, ["tile_x", "tile_y"], "left").selectExpr(
        *points.columns, f"coalesce({matching_zones}.zone_id, array()) AS zone_ids"
    )


def zone_traffic(track: DataFrame, index: DataFrame) -> DataFrame:
    """Count points, occupied points and distinct taxis per zone and hour."""
    return (
        with_zone_ids(track, index)
        .withColumn("zone_id", explode("zone_ids"))
        .groupBy("zone_id", clock.window_start(clock.HOUR_MS).alias("hour_start"))
        .agg(
            count("*").alias("n_points"),
            expr("count_if(passenger > 0) AS n_occupied"),
            count_distinct("taxi_id").alias("n_taxis"),
        )
    )


def zone_visits(track: DataFrame, index: DataFrame) -> DataFrame:
    """Group a taxi's consecutive points in a zone into visits; flag those that gain a passenger."""
    zone_points = with_zone_ids(with_previous(track), index).selectExpr(
        "*", "explode(zone_ids) AS zone_id", "prev_utc AS follows"
    )
    visits = find_runs(
        zone_points,
        ["zone_id", "taxi_id"],
        breaks="first_follows IS DISTINCT FROM prev_utc",
        carry=["passenger", "follows"],
    )
    return visits.selectExpr(
        "zone_id",
        "taxi_id",
        "first_utc AS enter_utc",
        "last_utc AS leave_utc",
        "n_points",
        "(first_passenger <= 0 AND last_passenger > 0) IS TRUE AS found_passenger",
    )


def _tiles_to_degrees_sql(tiles: str) -> str:
    return f"(({tiles}) * {TILE_DEGREES}D)"


def _point_in_polygon_sql(edges: str, x: str, y: str) -> str:
    """Return SQL that tests whether an eastward ray from (x, y) crosses an odd number of edges."""
    return f"""aggregate({edges}, false, (odd, e) -> odd != IF(
        (e.y1 > {y}) = (e.y2 > {y}),
        false,
        {x} < e.x1 + (e.x2 - e.x1) * ({y} - e.y1) / (e.y2 - e.y1)))"""
