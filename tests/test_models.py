"""Tests that models beat simple baselines on held-out days and recover synthetic patterns."""

import cmath
import math
import random
from collections import Counter

import numpy as np
import pytest
from made_up import (
    BLOCK_M,
    DAY,
    MIDNIGHT,
    SECOND,
    Ping,
    generate_grid_drive,
    create_pings_df,
    place,
)
from pyspark.sql.functions import expr
from support import get_data_dir, connect_duckdb, haversine, collect_sorted_tuples

from cabtrail.models import routes, stands, streets
from cabtrail.plans import learning, passengers_sql, traffic_sql
from cabtrail.plans.inputs_sql import HOUR, TRACK, cell
from cabtrail.plans.learning import CUT_UTC
from cabtrail.scratch import stage
from cabtrail.sources.tables import read_table


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


def compute_reference_pickups(data_dir: str):
    sql = f"""
        SELECT *, {cell(5)} AS cell_id, {HOUR.format("utc")} AS hour_of_day
        FROM ({passengers_sql.CHANGE_POINTS}) WHERE delta > 0"""
    return connect_duckdb(data_dir).sql(sql).df()


def project_to_plane(lon, lat) -> np.ndarray:
    return 95_700 * np.asarray(lon) + 111_200j * np.asarray(lat)


def test_trip_duration_model_beats_median_baseline(spark, folder):
    trips = connect_duckdb(folder).sql(passengers_sql.PASSENGER_TRIPS).df()
    durations_s = (trips.dropoff_utc - trips.pickup_utc) / SECOND
    predictions = learning.trip_duration_model(spark, folder).toPandas()
    assert sorted(predictions.actual_s) == sorted(
        durations_s[trips.pickup_utc >= CUT_UTC]
    )
    baseline_mae = (
        (predictions.actual_s - durations_s[trips.dropoff_utc < CUT_UTC].median())
        .abs()
        .mean()
    )
    assert (
        predictions.actual_s - predictions.predicted_s
    ).abs().mean() < 0.5 * baseline_mae


def test_demand_forecast_beats_previous_day_baseline(spark, folder):
    pickups = compute_reference_pickups(folder)
    group_keys = ["cell_id", "hour_of_day"]
    predictions = (
        learning.pickup_demand_forecast(spark, folder).toPandas().set_index(group_keys)
    )

    def count_pickups(day_start: int):
        day_pickups = pickups[pickups.utc.between(day_start, day_start + DAY - 1)]
        return (
            day_pickups.groupby(group_keys)
            .size()
            .reindex(predictions.index, fill_value=0)
        )

    assert len(predictions) == 24 * pickups[pickups.utc < CUT_UTC].cell_id.nunique()
    assert (predictions.actual == count_pickups(CUT_UTC)).all()
    baseline_error = np.linalg.norm(predictions.actual - count_pickups(CUT_UTC - DAY))
    assert (
        np.linalg.norm(predictions.actual - predictions.predicted)
        < 0.85 * baseline_error
    )


def test_late_ping_does_not_leak_forecast_day_into_training(spark, tmp_path):
    forecasts = []
    for passenger in (0, 1):
        holdout_ping = Ping("T", CUT_UTC, passenger=passenger)
        late_ping = Ping("T", CUT_UTC - 1, passenger=1)
        pings_df = create_pings_df(
            [Ping("U", MIDNIGHT, passenger=1), holdout_ping, late_ping]
        )
        pings_df.write.parquet(f"{tmp_path}/{passenger}/pings.parquet")
        forecast_df = learning.pickup_demand_forecast(spark, f"{tmp_path}/{passenger}")
        forecasts.append(
            dict(collect_sorted_tuples(forecast_df, "hour_of_day", "predicted"))
        )
    assert forecasts[0] == forecasts[1] == dict.fromkeys(range(24), 0) | {0: 1, 23: 1}


def test_next_cell_model_beats_most_frequent_successor_baseline(spark, folder):
    moves = connect_duckdb(folder).sql(traffic_sql.CELL_MOVES).df()
    train = moves[moves.next_utc < CUT_UTC]
    holdout = moves[moves.utc >= CUT_UTC]
    top_successors = train.groupby("from_cell").to_cell.agg(
        lambda cells: cells.mode()[0]
    )
    baseline_accuracy = (
        holdout.from_cell.map(top_successors) == holdout.to_cell
    ).mean()
    predictions = learning.next_cell_model(spark, folder).toPandas()
    assert sorted(zip(predictions.utc, predictions.actual_cell)) == sorted(
        zip(holdout.utc, holdout.to_cell)
    )
    assert (predictions.predicted_cell != predictions.from_cell).all()
    assert (
        predictions.predicted_cell == predictions.actual_cell
    ).mean() > baseline_accuracy + 0.3


def test_occupancy_is_predicted_from_motion(spark, folder):
    predictions = learning.occupancy_model(spark, folder).toPandas()
    label_count_sql = (
        f"WITH {TRACK} SELECT count(passenger) FROM track WHERE utc >= {CUT_UTC}"
    )
    assert [(len(predictions),)] == connect_duckdb(folder).sql(
        label_count_sql
    ).fetchall()
    assert predictions.probability.between(0, 1).all()
    recalls = (
        ((predictions.probability >= 0.5) == predictions.actual)
        .groupby(predictions.actual)
        .mean()
    )
    assert recalls.mean() > 0.73


def test_holdout_labels_do_not_leak_into_occupancy_model(spark, odd_dir, tmp_path):
    flipped_label = expr(f"IF(utc >= {MIDNIGHT}, int(passenger <= 0), passenger)")
    pings_df = read_table(spark, odd_dir, "pings").withColumn(
        "passenger", flipped_label
    )
    pings_df.write.parquet(f"{tmp_path}/pings.parquet")
    predictions = [
        learning.occupancy_model(spark, data_dir, MIDNIGHT)
        .orderBy("taxi_id", "utc")
        .toPandas()
        for data_dir in (odd_dir, str(tmp_path))
    ]
    assert (predictions[0].actual != predictions[1].actual).all()
    assert np.allclose(predictions[0].probability, predictions[1].probability)


@pytest.mark.parametrize(
    "cut", [1, MIDNIGHT], ids=["no_training_rows", "odd_training_rows"]
)
@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (learning.trip_duration_model, "predicted_s >= 0 AND predicted_s < 1e9"),
        (
            learning.next_cell_model,
            "length(predicted_cell) = 6 AND predicted_cell != from_cell",
        ),
        (learning.occupancy_model, "probability >= 0 AND probability <= 1"),
    ],
    ids=["trip_duration", "next_cell", "occupancy"],
)
def test_every_row_has_valid_prediction(spark, odd_dir, query, is_sound, cut):
    assert set(collect_sorted_tuples(query(spark, odd_dir, cut), is_sound)) == {(True,)}


def test_stands_are_near_centroids_and_beat_busiest_cells_baseline(spark, folder):
    pickups = compute_reference_pickups(folder)
    placements = (
        learning.taxi_stand_placement(spark, folder).orderBy("lon", "lat").toPandas()
    )
    assert list(placements.stand_id) == list(range(1, 21))
    pickup_points = project_to_plane(pickups.lon, pickups.lat)
    stand_points = project_to_plane(placements.lon, placements.lat)
    distances = abs(pickup_points[:, None] - stand_points)
    for index, stand in enumerate(stand_points):
        assigned_points = pickup_points[distances.argmin(axis=1) == index]
        assert (
            len(assigned_points) == placements.n_pickups[index]
            and abs(assigned_points.mean() - stand) <= 50
        )
    busiest_cells = pickups.cell_id.value_counts().index[:20]
    centroids = np.array(
        [pickup_points[pickups.cell_id == cell_id].mean() for cell_id in busiest_cells]
    )
    baseline_sse = (abs(pickup_points[:, None] - centroids).min(axis=1) ** 2).sum()
    assert (distances.min(axis=1) ** 2).sum() < 0.5 * baseline_sse


@pytest.mark.parametrize("n_places", [0, 1, 4])
def test_one_stand_per_location_when_fewer_locations_than_stands(n_places):
    pickups = [Ping("T", MIDNIGHT, *place(n % 2, n // 2)) for n in range(n_places)] * 3
    stands_df = stands.place_stands(create_pings_df(pickups))
    assert collect_sorted_tuples(stands_df, "stand_id", "n_pickups") == [
        (n + 1, 3) for n in range(n_places)
    ]


def test_routes_cluster_by_shape_and_direction_not_endpoints_or_speed():
    waypoints = {"east": (0, 3000, 3000 + 3000j), "north": (0, 3000j, 3000 + 3000j)}
    waypoints |= {"back": waypoints["east"][::-1], "parked": (-9000,) * 3}
    pings = []
    for name, (start, turn, end) in waypoints.items():
        for n_steps in (2, 5, 11):
            path = [
                *np.linspace(start, turn, n_steps, endpoint=False),
                *np.linspace(turn, end, 4),
            ]
            for step, point in enumerate(map(complex, path), 1):
                utc = MIDNIGHT + 60 * SECOND * step
                occupied = int(step < len(path))
                pings.append(
                    Ping(
                        f"{name}-{n_steps}",
                        utc,
                        *place(point.real, point.imag),
                        occupied,
                    )
                )
    clustered_trips = routes.cluster_routes(create_pings_df(pings)).collect()
    assert (
        len(
            {
                (row.cluster_id, row.taxi_id.split("-")[0], row.route)
                for row in clustered_trips
            }
        )
        == 4
    )
    representatives = sorted(
        row.cluster_id for row in clustered_trips if row.is_representative
    )
    assert representatives == sorted({row.cluster_id for row in clustered_trips})
    assert all(
        row.cluster_trips == 3 and row.deviation_m < 1 for row in clustered_trips
    )
    east_wkt = next(row.route for row in clustered_trips if row.taxi_id == "east-2")
    assert (
        east_wkt.startswith("LINESTRING (114.360000 30.550000, ")
        and east_wkt.count(",") == 7
    )


def test_route_clustering_ignores_spikes_and_leaves_shared_id_jumps_unclustered():
    def create_trip(taxi_id: str, points: list[tuple]) -> list[Ping]:
        return [
            Ping(
                taxi_id,
                MIDNIGHT + 30 * SECOND * step,
                *place(*point),
                int(step < len(points)),
            )
            for step, point in enumerate(points, 1)
        ]

    straight_path = [(300 * step, 0) for step in range(7)]
    pings = create_trip("clean", straight_path) + create_trip(
        "spiked", [*straight_path[:3], (900, 9000), *straight_path[4:]]
    )
    pings += create_trip("0000000", [(0, 0), (100, 0), (9000, 0), (9100, 0)])
    clustered_df = routes.cluster_routes(create_pings_df(pings))
    columns = (
        "taxi_id",
        "is_drivable",
        "cluster_trips",
        "is_representative",
        "round(deviation_m)",
    )
    assert collect_sorted_tuples(clustered_df, *columns) == [
        ("0000000", False, None, False, None),
        ("clean", True, 2, True, 0),
        ("spiked", True, 2, False, 0),
    ]


def test_every_sample_trip_is_near_drivable_representative_or_flagged(spark):
    data_dir = get_data_dir("sf0.1")
    clustered_trips = learning.route_clusters(spark, data_dir).toPandas()
    trips = connect_duckdb(data_dir).sql(passengers_sql.PASSENGER_TRIPS).df()
    assert (
        len(clustered_trips)
        == len(trips)
        == len(clustered_trips := clustered_trips.merge(trips))
    )
    assert (
        clustered_trips.is_drivable.mean() > 0.9
        and clustered_trips.deviation_m.max() <= 500
    )
    representatives = clustered_trips[clustered_trips.is_representative]
    assert len(representatives) == clustered_trips.cluster_id.nunique() > 500
    for trip in representatives.itertuples():
        points = [
            tuple(map(float, pair.split())) for pair in trip.route[12:-1].split(",")
        ]
        length_m = sum(haversine(*a, *b) for a, b in zip(points, points[1:]))
        assert length_m <= 50.1 * (trip.dropoff_utc - trip.pickup_utc) / SECOND


@pytest.mark.parametrize("degrees", [0, 40])
def test_street_grid_is_inferred_regardless_of_rotation(degrees):
    rotation = cmath.rect(1, math.radians(degrees))
    origin = complex(project_to_plane(*place(0, 0)))
    rng, pings = random.Random(0), []
    for taxi_id in range(30):
        for ping in generate_grid_drive(str(taxi_id), rng, MIDNIGHT, n_blocks=3):
            point = (complex(project_to_plane(ping.lon, ping.lat)) - origin) * rotation
            (lon, lat), direction = (
                place(point.real, point.imag),
                (ping.direction - degrees) % 360,
            )
            pings.append(ping._replace(lon=lon, lat=lat, direction=direction))
    outliers = [
        Ping("lost", MIDNIGHT, 114.8),
        Ping("odd", MIDNIGHT, speed=None, direction=math.nan),
    ]
    track_df = create_pings_df(pings + outliers)
    links_df = stage(streets.infer_links(track_df))
    snapped_df = stage(streets.snap_to_links(track_df, links_df))
    link_summary = streets.summarize_links(links_df, snapped_df).toPandas()

    def to_grid_coords(lon, lat) -> np.ndarray:
        return (project_to_plane(lon, lat) - origin) / rotation / BLOCK_M

    node_degrees = Counter()
    for end in ("from", "to"):
        junctions = link_summary[link_summary[f"{end}_is_junction"]]
        points = to_grid_coords(junctions[f"{end}_lon"], junctions[f"{end}_lat"])
        assert abs(points - np.rint(points)).max() * BLOCK_M < 15
        node_degrees.update(zip(np.rint(points), junctions[f"{end}_node"]))
    four_way_junctions = {
        point for (point, _), n_links in node_degrees.items() if n_links == 4
    }
    assert four_way_junctions >= {1 + 1j, 1 + 2j, 2 + 1j, 2 + 2j}
    assert len({point for point, _ in node_degrees}) == len(node_degrees) == 16
    assert link_summary.length_m.sum() == pytest.approx(24 * BLOCK_M, rel=0.08)

    assert collect_sorted_tuples(snapped_df.where("link_id IS NULL"), "taxi_id") == [
        ("lost",)
    ]
    matched_pings = snapped_df.dropna().toPandas()
    points = to_grid_coords(matched_pings.snapped_lon, matched_pings.snapped_lat)
    offsets_m = (points - np.rint(points)) * BLOCK_M
    assert np.minimum(abs(offsets_m.real), abs(offsets_m.imag)).mean() < 2
    assert link_summary.n_points.sum() == len(matched_pings)
