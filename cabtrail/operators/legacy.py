"""Parse exports from the legacy key-value stores into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    regexp_extract,
    struct,
    when,
)

from cabtrail.functions import avro, clock, geohash, text
from cabtrail.operators.parsing import parse_lines
from cabtrail.operators.winners import get_current_entries

ENTRY_KEY = ["row_key", "qualifier"]
BAD_PAYLOAD = "bad_payload"


def validate_archive(writes: DataFrame, zone: str = clock.UTC) -> DataFrame:
    """Parse the current archive entries and add a validation ``status`` and corrected row key."""
    entries = get_current_entries(writes, ENTRY_KEY).withColumnRenamed(
        "payload", "line"
    )
    expected_key = concat(geohash.cell(geohash.FINE_PRECISION), "trailer")
    status = (
        when(isnotnull("error"), BAD_PAYLOAD)
        .when(
            (col("row_key") != expected_key) | expr("qualifier != taxi_id"), "bad_key"
        )
        .when(expr("trailer != CAST(utc AS STRING)"), "time_shifted")
        .otherwise("ok")
    )
    return (
        parse_lines(entries, zone)
        .withColumns({"status": status, "new_row_key": text.archive_key()})
        .withColumnRenamed("line", "payload")
    )


def decode_index(writes: DataFrame) -> DataFrame:
    """Decode each Avro ``datum`` into columns and add ``error``, which is null for valid records.

    A datum contains a length-prefixed ``traj_id``, followed by ``lon``, ``lat`` and ``utc``.
    """
    is_valid_length = "head != '' AND text_size >= 0 AND text_size <= length(datum)"
    datum_parts = (
        writes.withColumn(
            "head", regexp_extract(F.hex("datum"), f"^{avro.VARINT_PATTERN}", 0)
        )
        .withColumn("text_size", avro.decode_long("head"))
        .withColumn(
            "text_size", expr(f"IF({is_valid_length}, CAST(text_size AS INT), NULL)")
        )
        .selectExpr(
            "*",
            "CAST(substr(datum, length(head) DIV 2 + 1, text_size) AS STRING) AS traj_id",
            "hex(substr(datum, length(head) DIV 2 + 1 + text_size)) AS tail",
        )
    )
    error = (
        when(isnull("datum"), "no_datum")
        .when(isnull("text_size"), "bad_text_length")
        .when(
            ~col("tail").rlike(f"^.{{32}}{avro.VARINT_PATTERN}$"), "bad_record_length"
        )
        .when(~is_valid_utf8("traj_id"), "bad_utf8")
        .when(~col("traj_id").contains("-"), "bad_traj_id")
    )
    decoded = struct(
        "traj_id",
        avro.decode_double("substr(tail, 1, 16)").alias("lon"),
        avro.decode_double("substr(tail, 17, 16)").alias("lat"),
        avro.decode_long("substr(tail, 33)").alias("utc"),
        error.alias("error"),
    )
    # As in parsing, the inline generator stops downstream filters from re-evaluating the decoding.
    return datum_parts.select(*writes.columns, inline(array(decoded)))


def rekey_index(decoded: DataFrame) -> DataFrame:
    """Return the latest valid write per row key, full taxi ID and timestamp.

    Legacy qualifiers truncated IDs at the first hyphen, causing key collisions between taxis.
    Superseded writes are included to recover the overwritten records.
    """
    points = (
        decoded.filter("error IS NULL")
        .withColumn("taxi_id", expr("substr(traj_id, instr(traj_id, '-') + 1)"))
        .withColumn("new_qualifier", text.index_qualifier())
        .select(
            "row_key",
            "new_qualifier",
            "write_seq",
            "taxi_id",
            "traj_id",
            "lon",
            "lat",
            "utc",
        )
    )
    return get_current_entries(points, ["row_key", "new_qualifier"])
