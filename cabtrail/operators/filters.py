"""Row filters. All support predicate pushdown to the Parquet scan."""

from pyspark.sql import DataFrame

from cabtrail.functions.geo import CITY_BBOX, BoundingBox


def filter_by_bbox(pings: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Return pings inside the bounding box."""
    return pings.filter(bbox.contains())


def usable(pings: DataFrame, bbox: BoundingBox = CITY_BBOX) -> DataFrame:
    """Return pings with a taxi ID, a valid timestamp and a position inside the bounding box."""
    return filter_by_bbox(pings.filter("taxi_id IS NOT NULL AND utc > 0"), bbox)


def filter_moving(pings: DataFrame) -> DataFrame:
    """Return pings with a positive speed, excluding NaN, which Spark orders above every number."""
    return pings.filter("speed > 0 AND NOT isnan(speed)")
