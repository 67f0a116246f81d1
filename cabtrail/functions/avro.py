"""Decode Avro binary numbers from hex strings without the optional Avro connector."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A varint: up to nine bytes with the continuation (high) bit set, then one without.
VARINT_PATTERN = "(?:[89A-F].){0,9}[0-7]."


def decode_long(hex_expr: str) -> Column:
    """Decode a zigzag-encoded varint."""
    payload_bits = "bigint(conv(byte, 16, 10)) & 127"
    aggregate_args = (
        f"0L, (n, byte) -> n << 7 | {payload_bits}, n -> (n >>> 1) ^ -(n & 1)"
    )
    return expr(f"aggregate({_reverse_bytes_sql(hex_expr)}, {aggregate_args})")


def decode_double(hex_expr: str) -> Column:
    """Decode eight little-endian bytes as an IEEE 754 double."""
    exponent = "(bits >> 52 & 2047)"
    fraction = f"(bits & {2**52 - 1})"
    magnitude = f"""CASE {exponent}
        WHEN 2047 THEN IF({fraction} = 0, double('inf'), double('nan'))
        WHEN 0 THEN {fraction} * pow(2, -1074)
        ELSE ({fraction} + {2**52}) * pow(2, {exponent} - 1075) END"""
    return expr(f"""aggregate(
        {_reverse_bytes_sql(hex_expr)},
        0L,
        (bits, byte) -> bits << 8 | bigint(conv(byte, 16, 10)),
        bits -> IF(bits < 0, -1D, 1D) * {magnitude})""")


def _reverse_bytes_sql(hex_expr: str) -> str:
    return f"reverse(regexp_extract_all({hex_expr}, '..', 0))"
