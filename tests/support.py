"""Shared test helpers: table comparison, DuckDB views and geospatial reference implementations."""

import math
import os
from datetime import datetime, timezone

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabtrail import schemas
from cabtrail.functions.geohash import ALPHABET


def get_data_dir(scale: str) -> str:
    """Return the shared test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(rows, schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    return SparkSession.active().createDataFrame(create_arrow_table(rows, schema))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.selectExpr(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and register the tables in ``data_dir`` as views."""
    connection = duckdb.connect()
    for table in schemas.TABLES:
        path = f"{data_dir}/{table}.parquet"
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        # Parquet statistics exclude NaN, so without can_have_nan DuckDB would skip a range filter.
        scan_sql = f"read_parquet('{file_pattern}', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM {scan_sql}")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-11,
                1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        if not matches.all():
            first_mismatch = [int(np.argmin(matches))]
            raise AssertionError(
                f"{(~matches).sum()} rows differ in {field.name}, such as "
                f"{actual.take(first_mismatch).to_pylist()} and {expected.take(first_mismatch).to_pylist()}"
            )


def encode_geohash_by_bisection(lon: float, lat: float, precision: int) -> str:
    """Encode a geohash by alternately bisecting the longitude and latitude ranges."""
    ranges, position, code = [[-180.0, 180.0], [-90.0, 90.0]], (lon, lat), 0
    for bit in range(5 * precision):
        bounds = ranges[bit % 2]
        midpoint = sum(bounds) / 2
        is_upper = position[bit % 2] >= midpoint
        bounds[0 if is_upper else 1] = midpoint
        code = 2 * code + is_upper
    return "".join(
        ALPHABET[code >> 5 * index & 31] for index in reversed(range(precision))
    )


def haversine(lon_a: float, lat_a: float, lon_b: float, lat_b: float) -> float:
    """Return the great-circle distance between two positions in metres."""
    lon_term = math.sin(math.radians(lon_b - lon_a) / 2) ** 2
    lon_term *= math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    lat_term = math.sin(math.radians(lat_b - lat_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(lat_term + lon_term))


def time_text(utc: int, pattern: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Format an epoch-millisecond timestamp as a UTC string."""
    return datetime.fromtimestamp(utc // 1000, timezone.utc).strftime(pattern)
