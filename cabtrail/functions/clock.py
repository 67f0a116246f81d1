"""Parse and format epoch-millisecond timestamps independently of the session time zone."""

from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HALF_HOUR_MS = 30 * MINUTE_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
UTC = "UTC"

# Timestamp format sent by the GPS terminals: yyyy-MM-dd HH:mm:ss.
_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_time(text: str, zone: str = UTC) -> Column:
    """Parse a local timestamp in ``zone`` to epoch milliseconds; null if malformed or invalid."""
    local_ms = f"""(
        unix_date(try_cast(substr({text}, 1, 10) AS DATE)) * {DAY_MS}L
        + try_cast(substr({text}, 12, 2) AS INT) * {HOUR_MS}
        + try_cast(substr({text}, 15, 2) AS INT) * {MINUTE_MS}
        + try_cast(substr({text}, 18, 2) AS INT) * {SECOND_MS})"""
    utc_ms = _convert_timezone_sql(local_ms, "to_utc_timestamp", zone)
    return when(expr(text).rlike(_TIME_PATTERN), expr(utc_ms))


def window_start(length_ms: int, utc: str = "utc") -> Column:
    """Return the start of the epoch-aligned, half-open tumbling window containing ``utc``."""
    return expr(f"({utc}) - pmod({utc}, {length_ms}L)")


def hour_of_day(utc: str = "utc") -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return expr(f"CAST(pmod({utc}, {DAY_MS}) DIV {HOUR_MS} AS INT)")


def day_label(utc: str = "utc", zone: str = UTC) -> Column:
    """Format ``utc`` as ``yyyyMMdd`` in ``zone``."""
    return _format_local_time(utc, zone, clock_digits=0)


def minute_label(utc: str = "utc", zone: str = UTC) -> Column:
    """Format ``utc`` as ``yyyyMMddHHmm`` in ``zone``."""
    return _format_local_time(utc, zone, clock_digits=4)


def format_timestamp(utc: str = "utc", zone: str = UTC) -> Column:
    """Format ``utc`` as ``yyyyMMddHHmmss`` in ``zone``."""
    return _format_local_time(utc, zone, clock_digits=6)


def _format_local_time(utc: str, zone: str, clock_digits: int) -> Column:
    local_ms = _convert_timezone_sql(f"({utc})", "from_utc_timestamp", zone)
    ms_of_day = f"pmod({local_ms}, {DAY_MS})"
    date = (
        f"date_from_unix_date(try_cast(({local_ms} - {ms_of_day}) DIV {DAY_MS} AS INT))"
    )
    day = f"replace(CAST({date} AS STRING), '-', '')"
    if not clock_digits:
        return expr(day)
    hhmmss = (
        f"{ms_of_day} DIV {HOUR_MS} * 10000 + {ms_of_day} DIV {MINUTE_MS} % 60 * 100"
        f" + {ms_of_day} DIV {SECOND_MS} % 60"
    )
    return expr(
        f"concat({day}, left(lpad(CAST({hhmmss} AS STRING), 6, '0'), {clock_digits}))"
    )


def _convert_timezone_sql(millis: str, sql_function: str, zone: str) -> str:
    if zone == UTC:
        return millis
    return f"unix_millis({sql_function}(timestamp_millis({millis}), '{ZoneInfo(zone).key}'))"
