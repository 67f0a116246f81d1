"""Shared Spark session and test data fixtures."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from made_up import generate_edge_case_rows
from support import create_arrow_table, get_data_dir

from cabtrail import schemas
from cabtrail.operators.ordered import MIN_CHUNK_ROWS_KEY
from cabtrail.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a local session in an unusual time zone to catch results that depend on it."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_pieces(spark):
    """Lower the minimum chunk size so that small inputs exercise the hot-key code path."""
    spark.conf.set(MIN_CHUNK_ROWS_KEY, "5")
    yield
    spark.conf.unset(MIN_CHUNK_ROWS_KEY)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory with the smallest sample tables plus synthetic edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in generate_edge_case_rows().items():
        edge_cases = create_arrow_table(rows, schemas.TABLES[table])
        sample = pq.read_table(f"{get_data_dir('sf0.001')}/{table}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory with an empty Parquet table for each schema."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table, schema in schemas.TABLES.items():
        pq.write_table(create_arrow_table([], schema), data_dir / f"{table}.parquet")
    return str(data_dir)
