"""Avro datasets with the record schemas that downstream consumers expect. No field is nullable."""

import json

from pyspark.sql import SparkSession

from cabtrail.sinks.dataset import Dataset

# Use the full class name: Spark ships this class, but the alias "avro" needs the optional connector.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Record layouts, in field order: (Avro field name, Avro type, source column).
PING_LAYOUT = (
    ("taxiId", "string", "taxi_id"),
    ("time", "string", "time_text"),
    ("lon", "double", "lon"),
    ("lat", "double", "lat"),
    ("direction", "double", "direction"),
    ("speed", "double", "speed"),
    ("passenger", "int", "passenger"),
    ("utc", "long", "utc"),
    ("cellID", "string", "cell_id"),
)
SIMPLE_POINT_LAYOUT = (
    ("trajId", "string", "traj_id"),
    ("lon", "double", "lon"),
    ("lat", "double", "lat"),
    ("utc", "long", "utc"),
)

Layout = tuple[tuple[str, str, str], ...]


def pings(spark: SparkSession, output: str) -> Dataset:
    """Return the Avro dataset of full ping records."""
    return _create_avro_dataset(
        spark,
        f"{output}/pings",
        _to_ddl(PING_LAYOUT),
        _build_record_schema("Ping", PING_LAYOUT),
    )


def simple_points(spark: SparkSession, output: str) -> Dataset:
    """Return the Avro dataset of pings projected to trajectory ID, position and timestamp."""
    avro_schema = _build_record_schema("SimplePoint", SIMPLE_POINT_LAYOUT)
    return _create_avro_dataset(
        spark, f"{output}/simple_points", _to_ddl(SIMPLE_POINT_LAYOUT), avro_schema
    )


def segments(spark: SparkSession, output: str) -> Dataset:
    """Return the Avro dataset of segments, each with a nested array of full ping records."""
    points_type = {"type": "array", "items": _build_record_schema("Ping", PING_LAYOUT)}
    avro_schema = _build_record_schema(
        "Segment", [("points", points_type), ("code", "string"), ("taxiID", "string")]
    )
    spark_schema = (
        f"points ARRAY<STRUCT<{_to_ddl(PING_LAYOUT)}>>, code STRING, taxiID STRING"
    )
    return _create_avro_dataset(
        spark, f"{output}/segment_records", spark_schema, avro_schema
    )


def _to_ddl(layout: Layout) -> str:
    return ", ".join(f"{name} {avro_type}" for name, avro_type, _ in layout)


def _build_record_schema(name: str, layout) -> dict:
    fields = [{"name": field, "type": avro_type} for field, avro_type, *_ in layout]
    return {"type": "record", "namespace": "cabtrail", "name": name, "fields": fields}


def _create_avro_dataset(
    spark: SparkSession, path: str, spark_schema: str, avro_schema: dict
) -> Dataset:
    options = {"avroSchema": json.dumps(avro_schema)}
    return Dataset(spark, path, spark_schema, file_format=AVRO_FORMAT, options=options)
