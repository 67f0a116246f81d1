"""Tests that physical plans scale to large tables and that queries handle empty input."""

import re

import pytest
from made_up import DAY, MIDNIGHT, Ping, create_messages_df
from support import create_df

from cabtrail import schemas
from cabtrail.jobs.backfill import backfill_archive
from cabtrail.operators import entries, lookups
from cabtrail.plans.catalog import get_named_queries
from cabtrail.plans.inputs import load_city_pings
from cabtrail.sinks import stores

QUERIES = get_named_queries()


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_bbox_filter_and_projection_are_pushed_down(spark, odd_dir, explain):
    plan = explain(QUERIES["passenger_trips"](spark, odd_dir))
    assert (
        "GreaterThanOrEqual(lon,113.8499)"
        in re.search("PushedFilters: .*", plan).group()
    )
    [columns] = re.findall("ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", columns) == [
        "seq",
        "taxi_id",
        "lon",
        "lat",
        "passenger",
        "utc",
    ]


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("assign_cells", 0),
        ("time_buckets", 0),
        ("first_per_window", 1),
        ("segment_audit", 1),
        ("resample_tracks", 2),
        ("passenger_trips", 3),
        ("stay_points", 3),
        ("area_time_search", 2),
        ("zone_traffic", 3),
    ],
)
def test_plans_are_jvm_only_with_expected_shuffle_count(
    spark, odd_dir, explain, name, n_shuffles
):
    plan = explain(QUERIES[name](spark, odd_dir), "simple")
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    assert not re.search(r"hashpartitioning\(taxi_id#\d+, \d+\)", plan)
    assert plan.count("Exchange hashpartitioning") == n_shuffles


def test_feed_with_enough_splits_is_parsed_without_shuffle(
    spark, odd_dir, tmp_path, explain
):
    messages = spark.read.parquet(f"{odd_dir}/ping_messages.parquet")
    repartitioned = messages.repartition(spark.sparkContext.defaultParallelism)
    repartitioned.write.parquet(f"{tmp_path}/ping_messages.parquet")
    assert not re.search(
        "Exchange|Python", explain(QUERIES["local_time_buckets"](spark, tmp_path))
    )


def test_filtered_feed_splits_each_line_once(spark, odd_dir, explain):
    assert explain(QUERIES["event_time"](spark, odd_dir)).count("split(") == 1


def test_day_filter_prunes_partitions_in_every_scan(tmp_path, explain):
    for _ in range(2):
        table = backfill_archive(
            create_messages_df([Ping("T", MIDNIGHT)]), str(tmp_path)
        )
    plan = explain(table.read().where("day = '20240228'"))
    filters = re.findall("PartitionFilters: .*", plan)
    assert len(filters) == 3 and all("20240228" in predicate for predicate in filters)


def test_deduplication_and_write_share_one_shuffle_and_sort(
    spark, odd_dir, tmp_path, explain
):
    table = stores.daily(spark, str(tmp_path))
    latest = table.last_arrivals(
        entries.build_daily_entries(load_city_pings(spark, odd_dir))
    )
    plan = explain(latest.sortWithinPartitions("_day", *table.key), "simple")
    assert re.findall(r"Exchange \w+|Sort\w*", plan) == [
        "Sort",
        "Exchange rangepartitioning",
    ]


def test_area_search_reads_only_requested_time_ranges(spark, odd_dir, explain):
    request_rows = [
        (n, 114.0, 30.0, 115.0, 31.0, n, n + 1) for n in (MIDNIGHT, MIDNIGHT + DAY)
    ]
    requests = create_df(request_rows, schemas.TABLES["area_requests"])
    plan = explain(
        lookups.find_taxis_in_areas(load_city_pings(spark, odd_dir), requests)
    )
    filters = re.search("PushedFilters: .*", plan).group()
    assert (
        f"LessThanOrEqual(utc,{MIDNIGHT | 2**22 - 1})" in filters
        and "explode([22])" in plan
    )


@pytest.mark.parametrize("name", ["terminal_health", "simplify_trajectories"])
def test_pings_are_scanned_once_with_hot_keys(
    spark, odd_dir, tiny_pieces, monkeypatch, name
):
    df_class, scans = type(spark.range(0)), []

    def track_scans(action):
        def wrapper(df):
            scans.extend(
                path for path in df.inputFiles() if path.endswith("/pings.parquet")
            )
            return action(df)

        return wrapper

    for action in ("count", "collect", "isEmpty"):
        monkeypatch.setattr(df_class, action, track_scans(getattr(df_class, action)))
    monkeypatch.setattr(df_class, "write", property(track_scans(df_class.write.fget)))
    QUERIES[name](spark, odd_dir).collect()
    assert len(scans) == 1


@pytest.mark.parametrize(
    "name",
    [
        "cell_flow_rank",
        "travel_time_reach",
        "flow_regions",
        "pickup_hotspots",
        "dropoff_hot_spot_scores",
        "nearest_vacant_taxis",
        "distinct_taxis_approx",
        "split_shared_id_tracks",
        "simplify_trajectories",
        "pickup_demand_forecast",
        "route_clusters",
        "segment_size_study",
        "segments_stream",
        "trajectory_incremental_load",
    ],
)
def test_empty_tables_return_empty_results(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
