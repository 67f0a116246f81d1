"""Serialize pings as string keys, archive payloads and search documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from cabtrail.functions import clock, geohash


def format_double(value: str) -> Column:
    """Format a double as its shortest round-trip decimal, e.g. 90.0, 114.36, 1.0E7 or NaN."""
    # Before Java 19, a cast emits extra digits for some very large or small values, such as 2.0E23.
    when_clauses = " ".join(
        f"WHEN double({text}) = {value} THEN {text}"
        for text in (
            f"format_string('%.{digits}e', {value})" for digits in (14, 15, 16)
        )
    )
    scientific = regexp_replace(
        expr(f"CASE {when_clauses} END"), "([.][0-9]+?)0*e[+]?(-?)0*", "$1E$2"
    )
    magnitude = f"abs({value})"
    is_extreme = f"({magnitude} > 0 AND {magnitude} < 1e-3) OR ({magnitude} >= 1e15 AND {magnitude} < double('inf'))"
    return when(expr(is_extreme), scientific).otherwise(
        expr(f"CAST({value} AS STRING)")
    )


def payload() -> Column:
    """Serialize a ping's seven fields and ``utc`` as an unquoted CSV line."""
    doubles = [format_double(name) for name in ("lon", "lat", "direction", "speed")]
    return concat_ws(",", "taxi_id", "time_text", *doubles, "passenger", "utc")


def document_fields() -> list[Column]:
    """Return a search document's string fields: ``time`` and ``location`` (latitude first)."""
    return [
        col("utc").cast("string").alias("time"),
        concat_ws(",", format_double("lat"), format_double("lon")).alias("location"),
    ]


def document() -> Column:
    """Serialize a search document as JSON."""
    return to_json(struct(*document_fields()))


def trajectory_id(zone: str = clock.UTC) -> Column:
    """Build a taxi's daily trajectory ID: ``yyyyMMdd-<taxi_id>``."""
    return concat(clock.day_label(zone=zone), lit("-"), "taxi_id")


def archive_key(cell_length: int = geohash.FINE_PRECISION) -> Column:
    """Build the point archive row key: the geohash followed by ``utc`` in decimal."""
    return concat(geohash.cell(cell_length), col("utc").cast("string"))


def index_qualifier() -> Column:
    """Build an entry's qualifier within a cell and minute: the full taxi ID followed by ``utc``."""
    return concat("taxi_id", col("utc").cast("string"))
