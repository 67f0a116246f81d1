"""Staging of intermediate results in shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cabtrail.files import make_temporary_folder, remove_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_staged_in_block: ContextVar[list[DataFrame]] = ContextVar("staged_in_block")


def shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    Only a local session may leave both unset, in which case a temporary directory is used.
    """
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabtrail-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    path = f"{shared_folder(spark)}/cabtrail-{uuid.uuid4().hex}"
    make_temporary_folder(spark, path)
    return path


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in shared storage and read it back.

    This truncates the lineage. Downstream reads can prune columns, and the planner sees the table's
    actual size, so it broadcasts the table only when it is below the session's broadcast threshold.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    df.write.parquet(f"{scratch_dir}/rows")
    staged_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _staged_paths[staged_df] = scratch_dir
    _staged_in_block.get([]).append(staged_df)
    return staged_df


def restage(df: DataFrame, *intermediate_dfs: DataFrame) -> DataFrame:
    """Stage ``df``, then release the intermediate tables that were needed only to compute it."""
    staged_df = stage(df)
    release(*intermediate_dfs)
    return staged_df


def stage_and_clean_up(func: Callable[..., DataFrame], *args) -> DataFrame:
    """Stage the result of ``func(*args)`` and release any intermediate tables the call staged."""
    with short_lived():
        stage(func(*args))
        staged_df = _staged_in_block.get().pop()
    _staged_in_block.get([]).append(staged_df)
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``stage``. Other DataFrames are ignored."""
    for df in dfs:
        if df in _staged_paths:
            remove_folder(df.sparkSession, _staged_paths.pop(df))


@contextmanager
def short_lived() -> Iterator[None]:
    """Track the tables staged inside the ``with`` block and release them on exit."""
    staged_dfs = []
    token = _staged_in_block.set(staged_dfs)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        release(*staged_dfs)
