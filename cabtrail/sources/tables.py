"""Batch readers. All schemas are explicit, so no files are read for schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cabtrail import schemas

_REPARTITION_FACTOR = 3


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of the named input table."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_with_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``seq`` and ``line`` from the recorded feed in ``data_dir``.

    Parsing costs more than shuffling, so input with too few splits is repartitioned across cores.
    """
    messages = read_table(spark, data_dir, "ping_messages").select("seq", "line")
    n_partitions = _REPARTITION_FACTOR * messages.rdd.getNumPartitions()
    if 0 < n_partitions <= spark.sparkContext.defaultParallelism:
        return messages.repartition(n_partitions, "seq")
    return messages


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from text files. They have no arrival order, so ``seq`` is null."""
    lines = spark.read.text(path)
    return lines.select(
        lit(None).cast("bigint").alias("seq"), col("value").alias("line")
    )
