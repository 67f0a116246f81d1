"""Streaming readers for the live feed: ``seq`` (arrival order) and ``line``, from the beginning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabtrail import schemas

MAX_KAFKA_PARTITIONS = 2**16


def read_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a Parquet landing directory. Files must arrive in ``seq`` order."""
    reader = spark.readStream.schema(schemas.FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    messages_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from a Kafka topic keyed by taxi. Requires the ``spark-sql-kafka`` package."""
    options = build_kafka_options(bootstrap_servers, topic, messages_per_batch)
    return decode_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def build_kafka_options(
    bootstrap_servers: str, topic: str, messages_per_batch: int | None = None
) -> dict:
    """Build the Kafka source options for reading a topic from the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(messages_per_batch)
    return options


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Decode Kafka records to messages. ``seq`` is unique and increases within each ``partition``."""
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("seq"),
        col("value").cast("string").alias("line"),
        "partition",
    )
