"""Tests that operators which split skewed groups match their unsplit equivalents."""

import itertools
import math
import random

import pytest
from made_up import MIDNIGHT, MINUTE, Ping, create_pings_df, place
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, spark_partition_id
from support import create_df, haversine, collect_sorted_tuples

from cabtrail.operators import ordered, tracks
from cabtrail.operators.joins import blocked_join, join_nearby
from cabtrail.operators.percentiles import histogram, compute_percentiles
from cabtrail.operators.runs import find_runs


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("order", [["seq"], ["tick", "word", "seq"]])
def test_running_aggregates_match_window_functions(tiny_pieces, keys, order):
    rng = random.Random(0)
    df = create_df(
        [
            (
                rng.choice(["hot", "hot", "", f"cold{seq % 40}"]),
                seq**3,
                rng.choice([0, 0, 0, seq]),
                rng.choice(["", '"\\', "车", "\U0001f695"]),
                rng.choice([None, -5, seq]),
            )
            for seq in range(-600, 600)
        ],
        "key STRING, seq BIGINT, tick INT, word STRING, value INT",
    )
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = (
        lag("seq").over(window),
        F.max("value").over(preceding),
        F.sum("value").over(preceding),
    )
    actual_df = ordered.with_running_aggregates(
        df,
        keys,
        order,
        earlier=ordered.previous("seq"),
        most=ordered.max_before("value"),
        total=ordered.sum_before("value"),
    )
    assert collect_sorted_tuples(
        actual_df.select(*df.columns, "earlier", "most", "total")
    ) == collect_sorted_tuples(df.select("*", *expected_cols))


def test_single_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(1_000_000).selectExpr(
        "left(string(id), 0) AS key", "id * id AS seq"
    )
    numbered_df = ordered.with_position(df, ["key"], ["seq"])
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        expr("count_if((pos - 1) * (pos - 1) = seq) AS n")
    )
    partition_sizes = [row.n for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 500_000


@pytest.mark.parametrize("percent", [1, 50, 85, 99, 100])
def test_percentiles_are_exact(tiny_pieces, percent):
    rng = random.Random(percent)
    groups = {
        size: sorted(rng.choice([1.0, rng.random()]) for _ in range(size))
        for size in (1, 2, 20, 700)
    }
    df = create_df(
        [(size, v) for size in groups for v in groups[size]], "size INT, value DOUBLE"
    )
    percentiles_df = compute_percentiles(
        histogram(df, ["size"], "value"), ["size"], "value", chosen=percent
    )
    assert dict(collect_sorted_tuples(percentiles_df)) == {
        size: values[math.ceil(size * percent / 100) - 1]
        for size, values in groups.items()
    }


def test_finds_neighbours_across_slice_boundaries_within_max_gap():
    boundaries = [MIDNIGHT + n * tracks.SLICE_MS for n in range(4)]
    offset_pairs = [(-300_000, 0), (-1, 299_999), (-300_001, 0), (-1, 300_000)]
    times = [
        boundary + offset
        for boundary, offsets in zip(boundaries, offset_pairs)
        for offset in offsets
    ]
    neighbours_df = tracks.with_neighbours(
        create_pings_df([Ping("T", utc) for utc in times])
    )
    assert collect_sorted_tuples(neighbours_df, "utc", "prev_utc", "next_utc") == [
        (times[0], None, times[1]),
        (times[1], times[0], None),
        (times[2], None, times[3]),
        (times[3], times[2], None),
        *[(utc, None, None) for utc in times[4:]],
    ]


def test_runs_are_merged_across_multiple_slices():
    rng = random.Random(0)
    minutes = itertools.accumulate(rng.choice([7] * 60 + [11, 900]) for _ in range(600))
    pings = [
        Ping("T", MIDNIGHT + m * MINUTE, *place(rng.random() * 99, 0)) for m in minutes
    ]
    expected = [[pings[0]]]
    for prev_ping, ping in itertools.pairwise(pings):
        if ping.utc - prev_ping.utc > 10 * MINUTE:
            expected.append([])
        expected[-1].append(ping)
    assert max(run[-1].utc - run[0].utc for run in expected) > 3 * tracks.SLICE_MS

    actual = find_runs(
        create_pings_df(pings), ["taxi_id"], f"gap_ms > {10 * MINUTE}", path=["lon"]
    )
    actual = actual.orderBy("first_utc").collect()
    assert [[point.utc for point in run.path] for run in actual] == [
        [ping.utc for ping in run] for run in expected
    ]
    assert [run.distance_m for run in actual] == pytest.approx(
        [
            sum(haversine(*a[2:4], *b[2:4]) for a, b in itertools.pairwise(run))
            for run in expected
        ]
    )
    assert [i for i, run in enumerate(actual) if run.is_first or run.is_last] == [
        0,
        len(expected) - 1,
    ]


def test_runs_match_sequential_reference_with_varying_runs_per_slice():
    rng, pings, expected = random.Random(0), [], []
    for taxi_id in map(str, range(20)):
        values = [rng.randint(0, 2) for _ in range(40)]
        track = [
            Ping(taxi_id, MIDNIGHT + n * 40 * MINUTE, passenger=v)
            for n, v in enumerate(values)
        ]
        pings, prev_value = pings + track, None
        for value, [first, *rest] in itertools.groupby(
            track, lambda ping: ping.passenger
        ):
            expected.append((taxi_id, first.utc, 1 + len(rest), prev_value))
            prev_value = value
    runs_df = find_runs(
        create_pings_df(pings),
        ["taxi_id"],
        "first_passenger != prev_passenger",
        carry=["passenger"],
    )
    assert collect_sorted_tuples(
        runs_df, "taxi_id", "first_utc", "n_points", "before_passenger"
    ) == sorted(expected)


def test_blocked_join_matches_inner_join():
    left_df = create_df([(n % 3 and n % 7, n) for n in range(60)], "key INT, a INT")
    right_df = create_df(
        [(n % 2 and n % 11, n // 2) for n in range(90)], "key INT, b INT"
    )
    joined_df = blocked_join(left_df, right_df, ["key"], block_rows=5)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )


def test_join_nearby_finds_each_close_pair_once():
    rng = random.Random(0)
    points = [(n, n % 2, rng.randint(-9, 9), rng.uniform(-1, 1)) for n in range(120)]
    points_df = create_df(points, "id INT, side INT, x INT, y DOUBLE")
    pairs_df = join_nearby(points_df, points_df, {"x": 2, "y": 0.3}, on=["side"])
    assert collect_sorted_tuples(pairs_df, "id", "other_id") == [
        (a[0], b[0])
        for a, b in itertools.product(points, points)
        if a[1] == b[1] and abs(a[2] - b[2]) <= 2 and abs(a[3] - b[3]) <= 0.3
    ]
