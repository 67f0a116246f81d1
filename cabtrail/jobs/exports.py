"""Exports for downstream systems: JSON documents, text lines, Avro records and taxi sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from cabtrail import schemas
from cabtrail.functions import clock, geohash, text
from cabtrail.functions.geo import CITY_BBOX, BoundingBox
from cabtrail.operators import filters, occupancy, segments, traffic
from cabtrail.operators.winners import get_current_entries
from cabtrail.parallel import side_by_side
from cabtrail.scratch import stage
from cabtrail.sinks import avro, stores
from cabtrail.sinks.dataset import Dataset

_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in schemas.PING_COLUMNS)


def export_documents(
    pings: DataFrame, output: str, box: BoundingBox = CITY_BBOX
) -> DataFrame:
    """Write one search document per valid ping as JSON Lines."""
    documents = stores.documents(pings.sparkSession, output, "history_documents")
    documents.replace(filters.usable(pings, box).select(*text.document_fields()))
    return documents.read()


def export_change_documents(
    pings: DataFrame, output: str, box: BoundingBox = CITY_BBOX
) -> DataFrame:
    """Write one search document per pick-up and drop-off as JSON Lines."""
    documents = stores.documents(pings.sparkSession, output, "history_change_documents")
    documents.replace(
        occupancy.get_occupancy_changes(filters.usable(pings, box)).select(
            *text.document_fields()
        )
    )
    return documents.read()


def export_csv(pings: DataFrame, output: str) -> DataFrame:
    """Write pings as unquoted CSV, quarantining rows with nulls or embedded delimiters."""
    spark = pings.sparkSession
    is_csv_safe = expr(_IS_COMPLETE) & ~concat("taxi_id", "time_text").rlike("[,\r\n]")
    dataset = Dataset(spark, f"{output}/csv", "line STRING", file_format="text")
    quarantine = Dataset(spark, f"{output}/quarantine/csv", schemas.PINGS)
    with side_by_side(spark) as submit:
        submit(
            dataset.replace,
            _escape_leading_bom(
                pings.filter(is_csv_safe).withColumn("line", text.payload())
            ),
        )
        submit(quarantine.replace, pings.filter(~is_csv_safe))
    return dataset.read()


def export_raw_lines(messages: DataFrame, output: str) -> str:
    """Write single-line messages as text files and return their directory."""
    dataset = Dataset(
        messages.sparkSession, f"{output}/raw_lines", "line STRING", file_format="text"
    )
    dataset.replace(_escape_leading_bom(messages.filter(~col("line").rlike("[\r\n]"))))
    return dataset.folders()[0]


def export_avro_points(
    pings: DataFrame, output: str, box: BoundingBox = CITY_BBOX, zone: str = clock.UTC
) -> tuple[DataFrame, DataFrame]:
    """Write full pings and simple points as Avro and return both with internal column names."""
    spark = pings.sparkSession
    valid_df = filters.usable(pings, box)
    quarantine = Dataset(spark, f"{output}/quarantine/avro_points", schemas.PINGS)
    complete_df = valid_df.filter(_IS_COMPLETE).withColumns(
        {
            "cell_id": geohash.cell(geohash.COARSE_PRECISION),
            "traj_id": text.trajectory_id(zone),
        }
    )
    datasets = (
        (avro.pings(spark, output), avro.PING_LAYOUT),
        (avro.simple_points(spark, output), avro.SIMPLE_POINT_LAYOUT),
    )
    with side_by_side(spark) as submit:
        submit(quarantine.replace, valid_df.filter(f"NOT ({_IS_COMPLETE})"))
        for dataset, layout in datasets:
            submit(
                dataset.replace,
                complete_df.select(_to_record_fields(complete_df, layout)),
            )
    full_pings_df, simple_points_df = (
        dataset.read().toDF(*[column for _, _, column in layout])
        for dataset, layout in datasets
    )
    return full_pings_df, simple_points_df


def export_avro_segments(writes: DataFrame, output: str) -> DataFrame:
    """Write the current segments as nested Avro, quarantining those that contain nulls."""
    spark = writes.sparkSession
    is_point_complete = " AND ".join(
        f"p.{column} IS NOT NULL" for _, _, column in avro.PING_LAYOUT
    )
    is_complete = expr(f"forall(points, p -> {is_point_complete}) IS TRUE")
    current_df = stage(get_current_entries(writes, segments.SEGMENT_KEY))
    schema = schemas.TABLES["stored_segments"]
    quarantine = Dataset(spark, f"{output}/quarantine/avro_segments", schema)
    quarantine.replace(current_df.filter(~is_complete))
    records = transform(
        "points", lambda point: struct(*_to_record_fields(point, avro.PING_LAYOUT))
    )
    dataset = avro.segments(spark, output)
    dataset.replace(
        current_df.filter(is_complete).select(
            records.alias("points"), "code", col("taxi_id").alias("taxiID")
        )
    )
    return dataset.read()


def export_taxi_sketches(
    pings: DataFrame, output: str, box: BoundingBox = CITY_BBOX
) -> DataFrame:
    """Write one mergeable distinct-count sketch of taxis per cell and day."""
    table = Dataset(
        pings.sparkSession,
        f"{output}/taxi_sketches",
        "cell_id STRING, day_label STRING, n_pings BIGINT, sketch BINARY",
    )
    table.replace(traffic.taxi_sketches(filters.usable(pings, box)))
    return table.read()


def _escape_leading_bom(df: DataFrame) -> DataFrame:
    """Duplicate a byte order mark at the start of a file, because readers strip the first one."""
    is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
    extra_bom = when(
        col("opens_file") & col("line").startswith("\ufeff"), "\ufeff"
    ).otherwise("")
    return df.withColumn("opens_file", is_first_in_partition).select(
        concat(extra_bom, "line").alias("line")
    )


def _to_record_fields(source: DataFrame | Column, layout: avro.Layout) -> list[Column]:
    return [source[column].alias(field) for field, _, column in layout]
