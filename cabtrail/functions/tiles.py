"""Bin an axis into tiles so that proximity and range joins can run as equi-joins."""

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr


def tile_index(value: str, size: float) -> Column:
    """Return the index of the tile containing ``value``."""
    return expr(_tile_index_sql(value, size))


def explode_tiles(low: str, high: str, size: float) -> Column:
    """Generate one row per tile overlapping the inclusive range from ``low`` to ``high``."""
    return explode_range(_tile_index_sql(low, size), _tile_index_sql(high, size))


def explode_range(first: str, last: str) -> Column:
    """Generate one row per integer in ``[first, last]``, or no rows if ``first > last``."""
    return explode(expr(f"IF({first} <= {last}, sequence({first}, {last}), NULL)"))


def _tile_index_sql(value: str, size: float) -> str:
    return f"floor(({value}) / {float(size)!r}D)"
