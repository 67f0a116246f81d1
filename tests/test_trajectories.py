"""Test stays, simplification, companions and shared IDs against reference code and ground truth."""

import itertools
import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from made_up import (
    DAY,
    MIDNIGHT,
    MINUTE,
    SECOND,
    Ping,
    generate_grid_drive,
    create_pings_df,
    place,
)
from support import (
    assert_same_rows,
    encode_geohash_by_bisection,
    get_data_dir,
    connect_duckdb,
    haversine,
    time_text,
    collect_sorted_tuples,
)

from cabtrail.operators import companions, filters, lookups, shared_ids, simplify, stays
from cabtrail.plans import (
    inputs,
    inputs_sql,
    places_sql,
    trajectories,
    trajectories_sql,
)
from cabtrail.sources.tables import read_table


def load_reference_tracks(
    data_dir: str, by_day: bool = False
) -> dict[str, list[tuple]]:
    """Return time-ordered (utc, lon, lat) points per taxi, or per daily trajectory if `by_day`."""
    sql = (
        f"WITH {inputs_sql.TRACK} SELECT taxi_id, utc, lon, lat FROM track ORDER BY utc"
    )
    tracks = defaultdict(list)
    for taxi, *point in connect_duckdb(data_dir).sql(sql).fetchall():
        tracks[time_text(point[0], "%Y%m%d-") + taxi if by_day else taxi].append(
            tuple(point)
        )
    return tracks


def test_stay_points_match_sequential_reference(spark, odd_dir):
    expected = []
    for taxi, track in load_reference_tracks(odd_dir).items():
        groups = [[track[0]]]
        for point in track[1:]:
            anchor, previous = groups[-1][0], groups[-1][-1]
            if (
                haversine(*anchor[1:], *point[1:]) > 100
                or point[0] - previous[0] > 5 * MINUTE
            ):
                groups.append([])
            groups[-1].append(point)
        for times, lons, lats in (zip(*group) for group in groups):
            if times[-1] - times[0] >= 5 * MINUTE:
                centroid = [
                    pytest.approx(sum(vals) / len(vals), abs=1e-9)
                    for vals in (lons, lats)
                ]
                expected.append((taxi, times[0], times[-1], len(times), *centroid))
    assert len(expected) > 50
    assert collect_sorted_tuples(trajectories.stay_points(spark, odd_dir)) == sorted(
        expected
    )


def test_stay_can_span_multiple_days():
    pings = [
        Ping("T", MIDNIGHT + n * 5 * MINUTE, *place(n % 2 * 99, 0)) for n in range(600)
    ]
    assert collect_sorted_tuples(
        stays.stay_points(create_pings_df(pings)), "n_points"
    ) == [(600,)]


def test_gps_outlier_splits_stay_spanning_entire_time_slice():
    pings = [
        Ping("T", MIDNIGHT + n * MINUTE, *place(900 * (n == 10), 0)) for n in range(18)
    ]
    assert collect_sorted_tuples(
        stays.stay_points(create_pings_df(pings)), "n_points"
    ) == [(7,), (10,)]


def recursive_douglas_peucker(points: list[complex], first: int, last: int) -> set[int]:
    def distance_to_segment(index: int) -> float:
        span = points[last] - points[first]
        offset = points[index] - points[first]
        return (
            abs(offset - span * min(max((offset / span).real, 0), 1))
            if span
            else abs(offset)
        )

    farthest = max(range(first + 1, last), key=distance_to_segment, default=None)
    if farthest is None or distance_to_segment(farthest) <= 50:
        return {first, last}
    halves = (first, farthest), (farthest, last)
    return set().union(*(recursive_douglas_peucker(points, *half) for half in halves))


def test_simplification_matches_recursive_douglas_peucker(spark, odd_dir):
    expected = []
    for traj_id, track in load_reference_tracks(odd_dir, by_day=True).items():
        points = [complex(95_700 * lon, 111_200 * lat) for _, lon, lat in track]
        for index in recursive_douglas_peucker(points, 0, len(points) - 1):
            expected.append((traj_id, track[index][0], index + 1, *track[index][1:]))
    assert collect_sorted_tuples(
        trajectories.simplify_trajectories(spark, odd_dir)
    ) == sorted(expected)


def test_splitting_long_trajectories_across_tasks_keeps_same_points():
    rng = random.Random(0)
    straight = [Ping("line", MIDNIGHT + n, *place(n, n % 2)) for n in range(70)]
    loop = [
        Ping("loop", MIDNIGHT + n, *place(200 * (20 <= n < 45), 0)) for n in range(60)
    ]
    pings = create_pings_df(
        [*straight, *loop, *generate_grid_drive("T", rng, MIDNIGHT), Ping("", MIDNIGHT)]
    )
    actual = simplify.simplify_daily(pings, max_span_points=30)
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        simplify.simplify_daily(pings)
    )


def test_simplification_handles_single_point_loop_and_tie():
    loop = [
        Ping("L", MIDNIGHT + n, *place(east, 0))
        for n, east in enumerate([0, 200, 200, 0])
    ]
    simplified = simplify.simplify_daily(create_pings_df([Ping("A", MIDNIGHT), *loop]))
    assert collect_sorted_tuples(simplified, "right(traj_id, 1)", "pos") == [
        ("A", 1),
        ("L", 1),
        ("L", 2),
        ("L", 4),
    ]


def test_simplification_peak_memory_is_below_input_size():
    rng = np.random.default_rng(0)
    sizes = [1, 2, 310, 1, 97, 600]
    lines = [(rng.normal(0, 30, n) + 1j * rng.normal(0, 30, n)).cumsum() for n in sizes]
    retained = [
        recursive_douglas_peucker(line.tolist(), 0, len(line) - 1) for line in lines
    ]
    expected = [
        index in indices for indices, n in zip(retained, sizes) for index in range(n)
    ]
    points = np.tile(np.concatenate(lines), 1_000)
    tracemalloc.start()
    try:
        actual = simplify.douglas_peucker(
            points.real, points.imag, np.tile(sizes, 1_000), 50
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual.tolist() == expected * 1_000
    assert peak_bytes < points.nbytes


def test_similar_trajectories_have_exact_scores_and_high_recall(spark):
    data_dir = get_data_dir("sf0.1")
    cell_sets = {
        traj_id: {encode_geohash_by_bisection(lon, lat, 7) for _, lon, lat in track}
        for traj_id, track in sorted(
            load_reference_tracks(data_dir, by_day=True).items()
        )
    }
    expected = set()
    for a, b in itertools.combinations(
        [t for t in cell_sets if len(cell_sets[t]) >= 20], 2
    ):
        n_shared = len(cell_sets[a] & cell_sets[b])
        jaccard = n_shared / (len(cell_sets[a]) + len(cell_sets[b]) - n_shared)
        if jaccard >= 0.5:
            expected.add((a, b, n_shared, jaccard))
    actual = collect_sorted_tuples(
        trajectories.similar_trajectories_approx(spark, data_dir)
    )
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.9 * len(expected) > 0


def test_identical_cell_sets_match_each_other_and_similar_sets():
    def make_track(taxi: str, cells: range, day: int = 0) -> list[Ping]:
        return [Ping(taxi, MIDNIGHT + day * DAY + n, *place(200 * n, 0)) for n in cells]

    identical = (
        make_track("A", range(30))
        + make_track("A", range(30), day=1)
        + make_track("", range(30))
    )
    others = (
        make_track("B", range(3, 30))
        + make_track("far", range(25, 60))
        + make_track("few", range(19))
    )
    actual = companions.find_similar_trajectories(create_pings_df(identical + others))
    assert Counter(collect_sorted_tuples(actual, "n_shared", "jaccard")) == {
        (30, 1.0): 3,
        (27, 0.9): 3,
    }


def test_hot_key_handling_preserves_all_co_travellers(spark, odd_dir):
    moving = filters.filter_moving(inputs.load_city_pings(spark, odd_dir))
    expected = (
        connect_duckdb(odd_dir)
        .sql(trajectories_sql.CO_TRAVELLING_TAXIS)
        .to_arrow_table()
    )
    assert_same_rows(companions.find_co_travellers(moving, crowd=1).toArrow(), expected)


def test_dense_cell_does_not_cause_join_explosion(spark):
    dense_pings = spark.range(400_000).selectExpr(
        "string(id DIV 4) taxi_id",
        f"{MIDNIGHT} + id % 4 * {MINUTE} utc",
        "114D lon",
        "30D lat",
    )
    next_day_pings = create_pings_df(
        [Ping("7", MIDNIGHT + DAY), Ping("8", MIDNIGHT + DAY)]
    )
    actual = companions.find_co_travellers(
        dense_pings.unionByName(next_day_pings.select(dense_pings.columns))
    )
    assert collect_sorted_tuples(actual) == [("7", "8", 5, MIDNIGHT, MIDNIGHT + DAY)]


def test_expanding_nearest_taxi_search_matches_reference_sql(spark, odd_dir):
    requests = read_table(spark, odd_dir, "point_requests")
    actual = lookups.find_nearest_vacant_taxis(
        inputs.load_city_track(spark, odd_dir), requests, small_crowd=1
    )
    expected = (
        connect_duckdb(odd_dir).sql(places_sql.NEAREST_VACANT_TAXIS).to_arrow_table()
    )
    assert_same_rows(actual.toArrow(), expected)


def test_shared_id_is_split_into_per_vehicle_tracks_with_plausible_speeds():
    rng = random.Random(0)
    vehicles = [
        generate_grid_drive("0000000", rng, MIDNIGHT + rng.randrange(30) * SECOND)
        for _ in range(6)
    ]
    duplicates = vehicles[0][:3]
    unshared_pings = generate_grid_drive("T", rng, MIDNIGHT) + generate_grid_drive(
        "T", rng, MIDNIGHT + DAY
    )
    unshared_pings[9] = unshared_pings[9]._replace(lon=114.8, speed=math.nan)
    ground_truth = [*vehicles, unshared_pings]
    vehicle_by_point = {
        (p.utc, p.lon, p.lat): i for i, drive in enumerate(ground_truth) for p in drive
    }
    pings = [*itertools.chain(*ground_truth), *duplicates]

    tracks = defaultdict(list)
    for row in (
        shared_ids.assign_track_ids(create_pings_df(pings)).orderBy("utc").collect()
    ):
        tracks[row.is_shared_id, row.track_id].append((row.utc, row.lon, row.lat))
    assert sum(map(len, tracks.values())) == len(pings)
    assert [
        len(track) for (is_shared, _), track in tracks.items() if not is_shared
    ] == [len(unshared_pings)]
    links = [
        (a, b)
        for (is_shared, _), track in tracks.items()
        for a, b in itertools.pairwise(track)
        if is_shared and a != b
    ]
    assert all(
        haversine(*a[1:], *b[1:]) <= 50 * (b[0] - a[0]) / SECOND for a, b in links
    )
    n_correct = sum(vehicle_by_point[a] == vehicle_by_point[b] for a, b in links)
    assert n_correct >= 0.98 * len(links)
    assert n_correct >= 0.97 * sum(len(drive) - 1 for drive in vehicles)


def test_dense_cluster_with_different_id_and_day_does_not_affect_tracks():
    rng = random.Random(1)
    starts = [MIDNIGHT + rng.randrange(30) * SECOND for _ in range(12)]
    pings = [
        ping
        for start in starts
        for ping in generate_grid_drive("0000000", rng, start, 30, n_blocks=6)
    ]
    points = [place(rng.uniform(0, 900), rng.uniform(0, 900)) for _ in range(400)]
    cluster = [
        Ping("other", MIDNIGHT + 99 * DAY + 100 * n, *point)
        for n, point in enumerate(points)
    ]
    baseline = collect_sorted_tuples(
        shared_ids.assign_track_ids(create_pings_df(pings))
    )
    with_cluster = collect_sorted_tuples(
        shared_ids.assign_track_ids(create_pings_df(pings + cluster))
    )
    assert with_cluster[: len(pings)] == baseline and all(
        row[-2] for row in with_cluster
    )
