"""Tests that approximate distinct counts and quantiles are within tolerance of exact results."""

import bisect

import pytest
from made_up import MIDNIGHT
from support import connect_duckdb, collect_sorted_tuples

from cabtrail.operators.traffic import roll_up_sketches, taxi_sketches
from cabtrail.plans import traffic
from cabtrail.plans.inputs_sql import CITY, HOUR, cell, label


def test_low_cardinality_taxi_counts_are_exact_at_every_cube_level(spark, odd_dir):
    exact_sql = f"""
        WITH {CITY}, placed AS (SELECT *, {cell(5)} AS cell, {label("utc")} AS day FROM city)
        SELECT coalesce(cell, 'all'), coalesce(day, 'all'), count(*), count(DISTINCT taxi_id)
        FROM placed GROUP BY CUBE (cell, day)"""
    expected = sorted(connect_duckdb(odd_dir).sql(exact_sql).fetchall())
    assert (
        collect_sorted_tuples(traffic.distinct_taxis_approx(spark, odd_dir)) == expected
    )


def test_high_cardinality_taxi_count_is_estimated_with_bounded_sketch_size(spark):
    pings_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS taxi_id",
        f"{MIDNIGHT} + id * 1000 AS utc",
        "114D lon",
        "30D lat",
    )
    sketches_df = taxi_sketches(pings_df)
    assert max(collect_sorted_tuples(sketches_df, "length(sketch)")) < (17_000,)
    total = (
        roll_up_sketches(sketches_df)
        .filter("cell_id = 'all' AND day_label = 'all'")
        .first()
    )
    assert (total.n_pings, total.n_taxis) == (300_000, pytest.approx(100_000, rel=0.03))


def test_speed_quantiles_are_observed_values_within_rank_tolerance(spark, odd_dir):
    exact_sql = f"""
        WITH {CITY} SELECT {cell(5)}, {HOUR.format("utc")}, list(speed ORDER BY speed)
        FROM city WHERE speed > 0 AND isfinite(speed) GROUP BY ALL"""
    expected = sorted(connect_duckdb(odd_dir).sql(exact_sql).fetchall())
    actual = collect_sorted_tuples(traffic.speed_percentiles_approx(spark, odd_dir))
    assert [row[:3] for row in actual] == [
        (*key, len(speeds)) for *key, speeds in expected
    ]
    for row, (*_, speeds) in zip(actual, expected):
        for quantile, estimate in zip((0.15, 0.5, 0.85, 0.99), row[3:]):
            min_rank = bisect.bisect_left(speeds, estimate) + 1
            max_rank = bisect.bisect(speeds, estimate)
            tolerance = 0.01 * len(speeds) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(speeds)
                <= max_rank + tolerance
            )
