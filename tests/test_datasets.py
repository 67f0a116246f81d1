"""Tests for dataset retries, failed writes and resets, and for staging in the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr
from support import create_df, collect_sorted_tuples

from cabtrail import files, scratch
from cabtrail.parallel import side_by_side
from cabtrail.sinks import dataset as datasets
from cabtrail.sinks.dataset import Dataset, KeyedTable

SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, day=expr("left(key, 2)"), key=["key"]
    )


def read_key_values(table: Dataset, before: str = "") -> list[tuple]:
    return collect_sorted_tuples(table.read(before), "key", "value")


def test_upsert_replaces_all_rows_for_matching_keys_and_supports_deletes(table):
    table.upsert(create_df([("01a", 1), ("01a", 2), ("01b", 3), ("02a", 4)], SCHEMA))
    table.upsert(create_df([("01a", None), ("03a", 5)], SCHEMA))
    assert collect_sorted_tuples(
        table.read_with_action(), "key", "value", "day", "action"
    ) == [
        ("01a", None, "01", "replaced"),
        ("01b", 3, "01", "kept"),
        ("02a", 4, "02", "kept"),
        ("03a", 5, "03", "inserted"),
    ]
    table.upsert(
        create_df([("01b", 0, True), ("02a", 6, False)], f"{SCHEMA}, deleted BOOLEAN")
    )
    expected = [("01a", None), ("02a", 6), ("03a", 5)]
    assert read_key_values(table) == expected
    assert collect_sorted_tuples(
        table.read_days_of(create_df([("02z", 0)], SCHEMA)), "key"
    ) == [("02a",)]
    table.compact()
    assert read_key_values(table) == expected
    assert (len(table.folders()), len(table.obsolete_folders())) == (1, 3)


def test_tagged_writes_are_idempotent_and_support_time_travel(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path), SCHEMA)
    for tag, key in [("batch-1", "a"), ("batch-11", "b"), ("batch-1", "again")]:
        dataset.append(create_df([(key, 1)], SCHEMA), tag)
    dataset.compact()
    assert read_key_values(dataset) == [("a", 1), ("b", 1)]
    assert read_key_values(dataset, before="batch-11") == [("a", 1)]
    with pytest.raises(ValueError):
        dataset.has("../*")


def test_failed_write_preserves_existing_data_and_can_be_retried(spark, table):
    table.upsert(create_df([("01a", 1)], SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "'01a' key", "IF(id = 7, raise_error('lost'), 2) value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "load")
    assert read_key_values(table) == [("01a", 1)] and not table.has("load")
    table.replace(create_df([("01b", 2)], SCHEMA), "load")
    assert read_key_values(table) == [("01b", 2)]


def test_reset_creates_or_truncates_table_and_clears_tags(table):
    assert not table.exists()
    table.reset()
    first_generation = table.generation()
    table.upsert(create_df([("01a", 1)], SCHEMA), "load")
    table.reset()
    assert (
        table.exists()
        and table.generation() > first_generation
        and not table.has("load")
    )
    assert read_key_values(table) == []
    assert table.read().dtypes == [
        ("key", "string"),
        ("value", "int"),
        ("day", "string"),
    ]


def test_stream_compaction_recovers_from_crash_and_preserves_backfill(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(datasets, "MERGED_FOLDERS", 3)
    monkeypatch.setattr(datasets, "RETAINED_WRITES", 1)
    table.upsert(create_df([("01a", -1), ("01b", -1)], SCHEMA))
    [backfill_dir] = tmp_path.iterdir()
    expected = {"01b": -1}

    def inject_write_failure(_, df):
        return df.filter("raise_error('lost') IS NULL")

    for batch_id in range(20):
        key = f"02{batch_id % 7}"
        tag = f"stream-{batch_id}"
        previous_rows = read_key_values(table)
        batch_df = create_df(
            [(key, batch_id, False), ("01a", 0, True)], f"{SCHEMA}, deleted BOOLEAN"
        )
        batch_df = batch_df.filter("NOT deleted") if batch_id else batch_df
        if batch_id == 5:
            with monkeypatch.context() as patched, pytest.raises(
                Exception, match="lost"
            ):
                patched.setattr(Dataset, "_in_ranges", inject_write_failure)
                table.write_batch(batch_df, tag)
        table.write_batch(batch_df, tag)
        expected[key] = batch_id
        assert read_key_values(table, before=tag) == previous_rows
        assert len(list(tmp_path.iterdir())) <= 11
    assert read_key_values(table) == sorted(expected.items())
    assert len(table.folders()) == 5 and backfill_dir.exists()


def test_cleanup_deletes_only_released_staging_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    retained_df = scratch.stage(spark.range(2))
    with scratch.short_lived():
        staged_df = scratch.stage(source_df)
        restaged_df = scratch.restage(
            staged_df, staged_df, source_df, retained_df.select("id")
        )
        assert (
            not files.exists(spark, staged_df.inputFiles()[0])
            and restaged_df.count() == 3
        )
    assert not files.exists(spark, restaged_df.inputFiles()[0])
    assert (source_df.count(), retained_df.count()) == (3, 2)


def test_stage_and_clean_up_deletes_intermediate_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    result_df = scratch.stage_and_clean_up(
        lambda n: scratch.stage(spark.range(n)).filter("id > 0"), 3
    )
    assert result_df.count() == 2 and len(list(tmp_path.iterdir())) == 1


def test_stage_writes_to_shared_directory(spark):
    staged_df = scratch.stage(spark.range(3))
    shared_dir = scratch.shared_folder(spark).removeprefix("file:")
    assert staged_df.count() == 3 and all(
        shared_dir in path for path in staged_df.inputFiles()
    )


def test_cluster_requires_configured_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_actions_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(divmod, 1, 0)
        submit(lambda: results.append(spark.range(5).count()))
    assert results == [5]
