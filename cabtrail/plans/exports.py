"""Export queries. Each writes its files and returns the data read back from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, count, posexplode, size

from cabtrail.jobs import exports
from cabtrail.scratch import create_scratch_dir
from cabtrail.sinks.avro import PING_LAYOUT
from cabtrail.sources.tables import read_table


def point_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every city ping as a search document with its time and location."""
    return exports.export_documents(
        read_table(spark, data_dir, "pings"), create_scratch_dir(spark)
    )


def change_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every historical pick-up and drop-off as a search document."""
    return exports.export_change_documents(
        read_table(spark, data_dir, "pings"), create_scratch_dir(spark)
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export typed pings as headerless CSV in the archive's payload format."""
    return exports.export_csv(
        read_table(spark, data_dir, "pings"), create_scratch_dir(spark)
    )


def avro_export_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pings and their simple points as two Avro datasets."""
    pings = read_table(spark, data_dir, "pings")
    full_pings, simple_points = exports.export_avro_points(
        pings, create_scratch_dir(spark)
    )
    full_pings = full_pings.selectExpr(
        "'pings' AS dataset", "taxi_id AS record_id", "* EXCEPT (taxi_id)"
    )
    simple_points = simple_points.selectExpr(
        "'simple_points' AS dataset", "traj_id AS record_id", "* EXCEPT (traj_id)"
    )
    return full_pings.unionByName(simple_points, allowMissingColumns=True)


def avro_export_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current stored segments as a nested Avro dataset and return one row per point."""
    writes = read_table(spark, data_dir, "stored_segments")
    records = exports.export_avro_segments(writes, create_scratch_dir(spark))
    fields = [f"point.{field} AS {column}" for field, _, column in PING_LAYOUT[1:]]
    return records.select(
        "code", "taxiID", posexplode("points").alias("i", "point")
    ).selectExpr(
        "code",
        "taxiID AS taxi_id",
        "i + 1 AS pos",
        "point.taxiId AS point_taxi_id",
        *fields,
    )


def avro_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all three Avro datasets and return control totals for downstream reconciliation."""
    output_dir = create_scratch_dir(spark)
    full_pings, simple_points = exports.export_avro_points(
        read_table(spark, data_dir, "pings"), output_dir
    )
    segments = exports.export_avro_segments(
        read_table(spark, data_dir, "stored_segments"), output_dir
    )
    records = (
        full_pings.selectExpr("'pings' AS dataset", "array(utc) AS times")
        .union(simple_points.selectExpr("'simple_points'", "array(utc)"))
        .union(segments.selectExpr("'segments'", "points.utc"))
    )
    return records.groupBy("dataset").agg(
        count("*").alias("n_records"),
        F.sum(size("times")).alias("n_points"),
        F.min(array_min("times")).alias("first_utc"),
        F.max(array_max("times")).alias("last_utc"),
    )
