"""Parse raw lines into typed pings.

The line format is ``taxi_id,time,lon,lat,direction,speed,passenger,trailer``. Quotes are treated as
literal characters, and trailing empty tokens are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    rtrim,
    split,
    struct,
    when,
)

from cabtrail.functions import clock, geohash
from cabtrail.functions.geo import BoundingBox, is_valid_position
from cabtrail.schemas import PING_COLUMNS

TOKEN_COUNT = 8
BAD_ARITY = "bad_arity"

# Validate before casting: Spark would also accept "1.5d", "0x1p3", "inf" and padded integers.
_DOUBLE_PATTERN = r"^ *+(?:[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity) *+\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_NUMERIC_FIELDS = ("lon", "lat", "direction", "speed", "passenger")


def parse_lines(messages: DataFrame, zone: str = clock.UTC) -> DataFrame:
    """Parse ``line`` and add the ping columns, ``trailer`` (the eighth token) and ``error``.

    Unparseable fields are null. ``error`` holds the first validation failure, or null if valid.
    """
    tokens = split(rtrim("line", lit(",")), ",", TOKEN_COUNT + 1)
    fields = messages.withColumn("tokens", tokens).withColumns(
        {
            "taxi_id": get("tokens", 0),
            "time_text": get("tokens", 1),
            "lon": _parse_number(2, _DOUBLE_PATTERN, "double"),
            "lat": _parse_number(3, _DOUBLE_PATTERN, "double"),
            "direction": _parse_number(4, _DOUBLE_PATTERN, "double"),
            "speed": _parse_number(5, _DOUBLE_PATTERN, "double"),
            "passenger": _parse_number(6, _INTEGER_PATTERN, "int"),
            "trailer": get("tokens", 7),
            "utc": clock.parse_time("get(tokens, 1)", zone),
        }
    )
    error = when(expr(f"line IS NULL OR size(tokens) != {TOKEN_COUNT}"), BAD_ARITY)
    for name in _NUMERIC_FIELDS:
        error = error.when(isnull(name), f"bad_{name}")
    error = error.when(isnull("utc"), "bad_time").when(
        ~is_valid_position(), "bad_coordinate"
    )
    # Use a generator to block predicate pushdown. With a plain projection, each comparison
    # in a downstream filter would split and parse the line again.
    parsed = struct(*PING_COLUMNS, "trailer", error.alias("error"))
    return fields.select(*messages.columns, inline(array(parsed)))


def get_valid_pings(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid pings with their coarse cell. If ``strict``, any invalid line fails the query."""
    is_valid = isnull("error")
    if strict:
        error_message = concat_ws(": ", lit("Invalid line"), "error", "line")
        is_valid = isnull(assert_true(is_valid, error_message))
    pings = parsed.filter(is_valid).drop("error", "trailer")
    return pings.withColumn("cell_id", geohash.cell(geohash.COARSE_PRECISION))


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by ``get_valid_pings``, with their error code."""
    return parsed.filter("error IS NOT NULL").select("seq", "line", "error")


def drop_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Null out ``line`` for valid rows and drop ``trailer`` to reduce storage."""
    return parsed.withColumn("line", expr("IF(error IS NULL, NULL, line)")).drop(
        "trailer"
    )


def get_complete_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines with the expected token count, whether or not their fields parse."""
    return parsed.filter(f"error IS DISTINCT FROM '{BAD_ARITY}'")


def get_zero_filled_pings(parsed: DataFrame) -> DataFrame:
    """Return pings zero-filled from the first unparseable number on; such rows get a null cell."""
    filled_cols, all_parsed = _zero_filled_fields()
    filled_cols["cell_id"] = when(all_parsed, geohash.cell(geohash.COARSE_PRECISION))
    return get_complete_lines(parsed).withColumns(filled_cols).drop("error", "trailer")


@dataclass(frozen=True)
class FeedConfig:
    """Feed parsing options: bounding box filter, terminal time zone and validation strictness.

    With ``zero_fill``, a line with an unparseable number or time is kept and zero-filled from that
    field on. Only a wrong token count or out-of-range coordinates then make a line invalid.
    """

    box: BoundingBox | None = None
    zone: str = clock.UTC
    strict: bool = False
    zero_fill: bool = False

    def parse(self, messages: DataFrame) -> DataFrame:
        """Add the parsed fields and ``error`` to every message."""
        parsed = parse_lines(messages, self.zone)
        if not self.zero_fill:
            return parsed
        error = when(col("error") == BAD_ARITY, BAD_ARITY).when(
            ~is_valid_position(), "bad_coordinate"
        )
        return parsed.withColumns(_zero_filled_fields()[0]).withColumn("error", error)

    def in_area(self) -> Column:
        """Return a predicate for pings inside the bounding box; always true if none is set."""
        return self.box.contains() if self.box else lit(True)

    def kept(self, parsed: DataFrame) -> DataFrame:
        """Return the valid pings inside the bounding box."""
        if self.strict:
            # The area filter alone would drop lines with no position before they fail validation.
            return get_valid_pings(
                parsed.filter(self.in_area() | isnotnull("error")), strict=True
            )
        return get_valid_pings(parsed).filter(self.in_area())


def _zero_filled_fields() -> tuple[dict[str, Column], Column]:
    """Return the zero-filled numeric and time columns, and a flag for whether all numbers parsed.

    The first unparseable number and every field after it are set to 0.
    """
    filled_cols, all_parsed = {}, lit(True)
    for name in _NUMERIC_FIELDS:
        all_parsed &= isnotnull(name)
        filled_cols[name] = when(all_parsed, col(name)).otherwise(0)
    filled_cols["utc"] = coalesce(when(all_parsed, col("utc")), lit(0))
    return filled_cols, all_parsed


def _parse_number(index: int, pattern: str, sql_type: str) -> Column:
    token = get("tokens", index)
    return when(token.rlike(pattern), token.try_cast(sql_type))
