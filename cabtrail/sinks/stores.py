"""Output datasets shared by several jobs, each in its own subdirectory of the output path."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from cabtrail.functions import clock, geohash
from cabtrail.schemas import PING_FIELDS, PINGS, SIMPLE_POINT_FIELDS
from cabtrail.sinks.dataset import Dataset, KeyedTable

_UNKNOWN_DAY = "unknown"


def point_archive(
    spark: SparkSession, output: str, cell_length: int = geohash.FINE_PRECISION
) -> KeyedTable:
    """Return the table of pings as text, keyed by fine cell and time (``row_key``) and taxi."""
    utc_expr = f"try_cast(substr(row_key, {cell_length + 1}) AS BIGINT)"
    return KeyedTable(
        spark,
        f"{output}/point_archive",
        "row_key STRING, qualifier STRING, seq BIGINT, payload STRING",
        day=coalesce(clock.day_label(utc_expr), lit(_UNKNOWN_DAY)),
        key=("row_key", "qualifier"),
    )


def segments(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of ping arrays, keyed by window and cell (``code``) and taxi.

    Long arrays are paginated across multiple rows.
    """
    return KeyedTable(
        spark,
        f"{output}/segments",
        "code STRING, taxi_id STRING, first_pos BIGINT, "
        f"points ARRAY<STRUCT<{PING_FIELDS}, cell_id STRING, seq BIGINT>>",
        day=_day_or_unknown("left(code, 8)"),
        key=("code", "taxi_id"),
    )


def cell_minute(spark: SparkSession, output: str) -> KeyedTable:
    """Return the index of simple points, keyed by cell and minute (``row_key``), taxi and time."""
    return KeyedTable(
        spark,
        f"{output}/cell_minute",
        f"row_key STRING, qualifier STRING, {SIMPLE_POINT_FIELDS}, seq BIGINT",
        day=_day_or_unknown("substr(row_key, -12, 8)"),
        key=("row_key", "qualifier"),
    )


def daily(spark: SparkSession, output: str) -> KeyedTable:
    """Return the daily trajectory table: full pings by day and taxi (``traj_id``), in time order."""
    return KeyedTable(
        spark,
        f"{output}/daily",
        f"traj_id STRING, {PINGS}, cell_id STRING, n_replaced BIGINT",
        day=_day_or_unknown("left(traj_id, 8)"),
        key=("traj_id", "utc"),
    )


def quarantine(spark: SparkSession, output: str, job_name: str) -> Dataset:
    """Return the dataset of lines that a job failed to parse, each with its error."""
    return Dataset(
        spark,
        f"{output}/quarantine/{job_name}",
        "seq BIGINT, line STRING, error STRING",
    )


def documents(spark: SparkSession, output: str, name: str) -> Dataset:
    """Return a dataset of search documents stored as JSON Lines."""
    return Dataset(
        spark, f"{output}/{name}", "time STRING, location STRING", file_format="json"
    )


KEYED_STORES = {
    "point_archive": point_archive,
    "segments": segments,
    "cell_minute": cell_minute,
    "daily": daily,
}


def _day_or_unknown(day_expr: str) -> Column:
    return expr(f"IF({day_expr} RLIKE '^[0-9]{{8}}$', {day_expr}, '{_UNKNOWN_DAY}')")
