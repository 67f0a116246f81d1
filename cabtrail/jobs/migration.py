"""Migrate exports from the legacy key-value stores into cabtrail tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from cabtrail import schemas
from cabtrail.operators import legacy, segments
from cabtrail.operators.legacy import ENTRY_KEY
from cabtrail.operators.winners import get_current_entries
from cabtrail.scratch import stage
from cabtrail.sinks import stores
from cabtrail.sinks.dataset import Dataset

# Store name -> (key columns, SQL expression that extracts the coarse geohash from the key).
EXPORTED_STORES = {
    "archived_points": (ENTRY_KEY, "left(row_key, 4)"),
    "stored_segments": (segments.SEGMENT_KEY, "right(code, 4)"),
    "index_cells": (ENTRY_KEY, "left(row_key, 4)"),
}
_NULL_SEQ = "CAST(NULL AS BIGINT) AS seq"


def import_archive(writes: DataFrame, output: str) -> None:
    """Overwrite the point archive with its export's current entries, including corrupt ones."""
    current_df = get_current_entries(writes, ENTRY_KEY).selectExpr("*", _NULL_SEQ)
    stores.point_archive(writes.sparkSession, output).replace(current_df)


def import_segments(writes: DataFrame, output: str) -> None:
    """Overwrite the segment table with its export's current entries, including corrupt ones."""
    stores.segments(writes.sparkSession, output).replace(
        segments.paginate_exported_segments(writes)
    )


def import_index(writes: DataFrame, output: str) -> None:
    """Overwrite the cell-minute index with its export's current entries, nulling corrupt values."""
    current_df = legacy.decode_index(get_current_entries(writes, ENTRY_KEY)).selectExpr(
        *ENTRY_KEY,
        *[
            f"IF(error IS NULL, {c}, NULL) AS {c}"
            for c in ("traj_id", "lon", "lat", "utc")
        ],
        _NULL_SEQ,
    )
    stores.cell_minute(writes.sparkSession, output).replace(current_df)


def migrate_archive(writes: DataFrame, output: str) -> DataFrame:
    """Write archive payloads as a typed table and return its union with the quarantined entries."""
    spark = writes.sparkSession
    base_schema = "row_key STRING, qualifier STRING, status STRING"
    typed_table = Dataset(
        spark,
        f"{output}/typed_archive",
        f"{base_schema}, taxi_id STRING, lon DOUBLE, lat DOUBLE, direction DOUBLE, speed DOUBLE, "
        "passenger INT, utc BIGINT, new_row_key STRING",
        sort_by=["new_row_key"],
    )
    quarantine = Dataset(
        spark,
        f"{output}/quarantine/migrate_archive",
        f"{base_schema}, payload STRING, error STRING",
    )
    validated_df = stage(legacy.validate_archive(writes))
    typed_table.replace(validated_df.filter("error IS NULL"))
    quarantine.replace(validated_df.filter("error IS NOT NULL"))
    invalid_df = quarantine.read().drop("payload", "error")
    return typed_table.read().unionByName(invalid_df, allowMissingColumns=True)


def migrate_index(writes: DataFrame, output: str) -> DataFrame:
    """Decode the index's binary values and write a typed table keyed by the full taxi ID."""
    spark = writes.sparkSession
    typed_table = Dataset(
        spark,
        f"{output}/typed_index",
        "row_key STRING, new_qualifier STRING, write_seq BIGINT, taxi_id STRING, "
        + schemas.SIMPLE_POINT_FIELDS,
        sort_by=["row_key", "new_qualifier"],
    )
    quarantine = Dataset(
        spark,
        f"{output}/quarantine/migrate_index",
        f"{schemas.TABLES['index_cells']}, error STRING",
    )
    decoded_df = stage(legacy.decode_index(writes))
    quarantine.replace(decoded_df.filter("error IS NOT NULL"))
    typed_table.replace(legacy.rekey_index(decoded_df))
    return typed_table.read()


def compact_exports(exports: dict[str, DataFrame], output: str) -> DataFrame:
    """Compact each export to the current entry per key and report before/after counts per cell."""
    report_dfs = []
    for store, writes in exports.items():
        key, cell_sql = EXPORTED_STORES[store]
        table = Dataset(
            writes.sparkSession,
            f"{output}/compacted/{store}",
            schemas.TABLES[store],
            sort_by=key,
        )
        table.replace(get_current_entries(writes, key))
        cell = expr(cell_sql).alias("cell_id")
        before_df = writes.groupBy(cell).agg(
            count("*").alias("n_rows"), count_distinct("write_seq").alias("n_writes")
        )
        after_df = (
            table.read()
            .groupBy(cell)
            .agg(count("*").alias("n_entries"), F.min("write_seq").alias("oldest_kept"))
        )
        report_dfs.append(
            before_df.join(after_df, "cell_id").select(lit(store).alias("store"), "*")
        )
    return reduce(lambda acc, df: acc.unionByName(df), report_dfs)
