"""Exact base-32 geohash encoding and decoding using integer arithmetic.

Geohashes of the same length form a grid. A position's column and row each take one division to
compute, and the geohash encodes their interleaved bits. A point on a cell boundary belongs to the
cell with the higher index.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cabtrail.functions.geo import BoundingBox

COARSE_PRECISION = 4
FINE_PRECISION = 8
MAX_PRECISION = 12

# The standard geohash base-32 alphabet.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Each digit interleaves three bits of one axis with two of the other. This lookup table orders the
# alphabet by the three bits and then the two, which avoids interleaving bits for every row.
_DIGITS = "".join(
    ALPHABET[code]
    for code in sorted(range(32), key=lambda code: (code & 0b10101, code & 0b01010))
)
_MAX_AXIS_BITS = 30


def cell(length: int, lon: str = "lon", lat: str = "lat") -> Column:
    """Return the geohash of a position, or null if a coordinate is missing or out of range."""
    lon_bits, lat_bits = _bits_per_axis(length)
    return encode_geohash(
        length, _grid_index_sql(lon, 180, lon_bits), _grid_index_sql(lat, 90, lat_bits)
    )


def cell_index(length: int, lon: str = "lon", lat: str = "lat") -> Column:
    """Return a unique integer cell ID, cheaper to compute, compare and shuffle than a geohash."""
    lon_bits, lat_bits = _bits_per_axis(length)
    column = _grid_index_sql(lon, 180, lon_bits)
    row = _grid_index_sql(lat, 90, lat_bits)
    return expr(f"shiftleft(bigint({column}), {lat_bits}) | {row}")


def grid_column(length: int, lon: str = "lon") -> Column:
    """Return the grid column of a valid longitude, indexed from west to east."""
    return expr(_grid_index_sql(lon, 180, _bits_per_axis(length)[0]))


def grid_row(length: int, lat: str = "lat") -> Column:
    """Return the grid row of a valid latitude, indexed from south to north."""
    return expr(_grid_index_sql(lat, 90, _bits_per_axis(length)[1]))


def encode_geohash(length: int, column: str, row: str) -> Column:
    """Encode a grid column and row as a geohash."""
    digits = []
    axes = list(zip((column, row), _bits_per_axis(length)))
    for _ in range(length):
        (major, major_bits), (minor, minor_bits) = axes
        major_chunk = f"(int({major}) >> {major_bits - 3} & 7)"
        minor_chunk = f"(int({minor}) >> {minor_bits - 2} & 3)"
        digits.append(
            f"get(split('{_DIGITS}', ''), {major_chunk} << 2 | {minor_chunk})"
        )
        axes = [(minor, minor_bits - 2), (major, major_bits - 3)]
    return expr(f"concat({', '.join(digits)})")


def decode_geohash(length: int, geohash: str) -> tuple[Column, Column]:
    """Decode a geohash into its grid column and row."""
    major = minor = "0L"
    for position in range(1, length + 1):
        digit_index = f"(instr('{_DIGITS}', substr({geohash}, {position}, 1)) - 1)"
        major, minor = (
            f"({minor} * 4 + {digit_index} % 4)",
            f"({major} * 8 + {digit_index} DIV 4)",
        )
    column, row = (minor, major) if length % 2 else (major, minor)
    return expr(column), expr(row)


def cell_centre(length: int, geohash: str) -> tuple[Column, Column]:
    """Return the longitude and latitude of a geohash cell's centre."""
    column, row = decode_geohash(length, geohash)
    width, height = cell_size(length)
    return (column + 0.5) * width - 180, (row + 0.5) * height - 90


def cell_size(length: int) -> tuple[float, float]:
    """Return the cell width and height in degrees."""
    lon_bits, lat_bits = _bits_per_axis(length)
    return 360 / 2**lon_bits, 180 / 2**lat_bits


def grid_span(length: int, box: BoundingBox) -> tuple[range, range]:
    """Return the column and row ranges of the cells that overlap a bounding box."""

    def get_index_range(low: float, high: float, limit: int, step: float) -> range:
        first, last = (min(max(value, -limit), limit - step) for value in (low, high))
        offset = int(limit / step)
        return range(
            offset + math.floor(first / step), offset + math.floor(last / step) + 1
        )

    width, height = cell_size(length)
    return get_index_range(box.min_lon, box.max_lon, 180, width), get_index_range(
        box.min_lat, box.max_lat, 90, height
    )


def _bits_per_axis(length: int) -> tuple[int, int]:
    if not 1 <= length <= MAX_PRECISION:
        raise ValueError(f"A geohash has 1 to {MAX_PRECISION} characters, not {length}")
    return (5 * length + 1) // 2, 5 * length // 2


def _grid_index_sql(degrees: str, limit: int, bits: int) -> str:
    # The step is exactly representable in binary, so the quotient never rounds across a cell
    # boundary. Adding the limit first would: the sum loses the low bits of a value just below one.
    offset = 2 ** (_MAX_AXIS_BITS - 1)
    signed_index = f"floor(least({degrees} / {limit / offset!r}D, {offset - 1}D))"
    max_precision_index = (
        f"IF(abs({degrees}) <= {limit}D, int({signed_index}) + {offset}, NULL)"
    )
    return f"({max_precision_index} >> {_MAX_AXIS_BITS - bits})"
