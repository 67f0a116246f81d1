"""Geospatial helpers for bounding boxes, distances and headings."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# Scale factors for the city's local planar (equirectangular) projection.
METRES_PER_DEGREE_LON = 95_700
METRES_PER_DEGREE_LAT = 111_200

MAX_VALID_SPEED_KMH = 200


@dataclass(frozen=True)
class BoundingBox:
    """A longitude/latitude bounding box with inclusive or exclusive bounds."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float
    inclusive: bool = True

    def contains(self) -> Column:
        """Check whether ``lon`` and ``lat`` are within the box. Null and NaN never match."""
        lon, lat = col("lon"), col("lat")
        if self.inclusive:
            return lon.between(self.min_lon, self.max_lon) & lat.between(
                self.min_lat, self.max_lat
            )
        lon_in_range = (lon > self.min_lon) & (lon < self.max_lon)
        return lon_in_range & (lat > self.min_lat) & (lat < self.max_lat)

    @property
    def span_m(self) -> float:
        """Upper bound on the distance in metres between any two points in the box."""
        diagonal = math.hypot(self.max_lon - self.min_lon, self.max_lat - self.min_lat)
        return min(diagonal, 180) * METRES_PER_DEGREE

    def reach_degrees(self, radius_m: float) -> tuple[float, float]:
        """Return the maximum lon and lat deltas within ``radius_m`` of any point in the box."""
        lat_delta = 1.000001 * radius_m / METRES_PER_DEGREE
        max_abs_lat = min(max(abs(self.min_lat), abs(self.max_lat)) + lat_delta, 90)
        return min(lat_delta / math.cos(math.radians(max_abs_lat)), 360), lat_delta


# The two service areas: the whole city, and a strip through its centre. The strip's max latitude
# exceeds 90 degrees, so it is unbounded to the north.
CITY_BBOX = BoundingBox(113.8499, 30.3071, 114.8854, 30.8692)
STRIP_BBOX = BoundingBox(114.3509, 30.5184, 114.3757, 114.3757, inclusive=False)


def is_valid_position_sql(lon: str, lat: str) -> str:
    """Return ``is_valid_position`` as a SQL fragment for use in a larger expression."""
    return (
        f"(({lon} >= -180 AND {lon} <= 180 AND {lat} >= -90 AND {lat} <= 90) IS TRUE)"
    )


def is_valid_position(lon: str = "lon", lat: str = "lat") -> Column:
    """Check whether the coordinates are in range. Missing coordinates yield false, not null."""
    return expr(is_valid_position_sql(lon, lat))


def distance_sql(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return a SQL fragment that computes the haversine distance in metres."""
    return f"""({2 * EARTH_RADIUS_M} * asin(sqrt(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""


def distance_m(prefix_a: str, prefix_b: str = "") -> Column:
    """Return the haversine distance in metres between two prefixed lon/lat column pairs."""
    return expr(
        distance_sql(
            f"{prefix_a}lon", f"{prefix_a}lat", f"{prefix_b}lon", f"{prefix_b}lat"
        )
    )


def project_to_xy() -> list[Column]:
    """Project ``lon`` and ``lat`` to local planar ``x`` and ``y`` coordinates."""
    return [
        expr(f"lon * {METRES_PER_DEGREE_LON} AS x"),
        expr(f"lat * {METRES_PER_DEGREE_LAT} AS y"),
    ]


def unproject_to_lon_lat(prefix: str = "") -> list[Column]:
    """Convert the prefixed ``x`` and ``y`` back to ``lon`` and ``lat`` with the same prefix."""
    return [
        expr(f"{prefix}x / {METRES_PER_DEGREE_LON} AS {prefix}lon"),
        expr(f"{prefix}y / {METRES_PER_DEGREE_LAT} AS {prefix}lat"),
    ]


def valid_speed_mps() -> Column:
    """Return the reported speed in metres per second, or null if it is out of range."""
    return expr(
        f"IF(speed >= 0 AND speed <= {MAX_VALID_SPEED_KMH}, speed / 3.6D, NULL)"
    )


def valid_heading_rad() -> Column:
    """Return the reported heading in radians clockwise from north, or null if out of range."""
    return expr("IF(direction >= 0 AND direction <= 360, radians(direction), NULL)")
