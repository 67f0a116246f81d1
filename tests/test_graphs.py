"""Tests comparing the iterative graph algorithms with reference solutions."""

import heapq
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from support import (
    get_data_dir,
    connect_duckdb,
    create_df,
    haversine,
    collect_sorted_tuples,
)

from cabtrail.functions import geohash
from cabtrail.operators import graphs
from cabtrail.operators.communities import find_communities
from cabtrail.plans import traffic, traffic_sql


def compute_reference_edges(data_dir: str) -> list:
    return list(
        connect_duckdb(data_dir).sql(traffic_sql.CELL_TRANSITIONS).df().itertuples()
    )


def get_cell_centre(cell: str) -> tuple[float, float]:
    bits = "".join(f"{geohash.ALPHABET.index(digit):05b}" for digit in cell)
    lon, lat = (
        (int(axis, 2) + 0.5) / 2 ** len(axis) for axis in (bits[::2], bits[1::2])
    )
    return lon * 360 - 180, lat * 180 - 90


def compute_modularity(edges: list, get_region) -> float:
    total_weight = sum(edge.n_moves for edge in edges)
    volumes = Counter()
    for edge in edges:
        volumes[get_region(edge.from_cell)] += edge.n_moves
        volumes[get_region(edge.to_cell)] += edge.n_moves
    internal_weight = sum(
        e.n_moves for e in edges if get_region(e.from_cell) == get_region(e.to_cell)
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_connected_components_on_long_chain_star_and_cycle():
    chain = itertools.pairwise(random.Random(0).sample(range(200), 200))
    star = [(900, leaf) for leaf in range(300, 400)]
    edges = [*chain, *star, (501, 502), (502, 503), (503, 501), (502, 501), (7, 7)]
    assert dict(
        collect_sorted_tuples(
            graphs.connected_components(create_df(edges, "src INT, dst INT"))
        )
    ) == {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(301, 400), 900], 300),
        **dict.fromkeys([502, 503], 501),
    }


def test_greedy_matching_matches_sequential_reference():
    rng = random.Random(0)
    pairs = rng.sample(list(itertools.product(range(30), repeat=2)), 200)
    edges = sorted((float(rng.randrange(9)), *pair) for pair in pairs)
    expected = {}
    for _, src, dst in edges:
        if dst not in expected.values():
            expected.setdefault(src, dst)
    matches_df = graphs.greedy_matching(
        create_df(edges, "cost DOUBLE, src INT, dst INT")
    )
    assert collect_sorted_tuples(matches_df) == sorted(expected.items())


def test_find_chain_heads():
    edges_df = create_df(
        [*itertools.pairwise(range(99, 0, -1)), (200, 201)], "src INT, dst INT"
    )
    assert dict(collect_sorted_tuples(graphs.find_chain_heads(edges_df))) == {
        **dict.fromkeys(range(1, 99), 99),
        201: 200,
    }


def test_flow_rank_matches_exact_pagerank(spark, odd_dir):
    edges = compute_reference_edges(odd_dir)
    cells = sorted({cell for edge in edges for cell in (edge.from_cell, edge.to_cell)})
    transition_matrix = np.zeros((len(cells), len(cells)))
    for edge in edges:
        transition_matrix[cells.index(edge.to_cell), cells.index(edge.from_cell)] = (
            edge.move_share
        )
    is_dangling = transition_matrix.sum(axis=0) == 0
    assert is_dangling.any()
    transition_matrix[:, is_dangling] = 1 / len(cells)
    teleport = np.full(len(cells), 0.15 / len(cells))
    expected = np.linalg.solve(np.eye(len(cells)) - 0.85 * transition_matrix, teleport)
    actual = dict(collect_sorted_tuples(traffic.cell_flow_rank(spark, odd_dir)))
    assert actual == pytest.approx(dict(zip(cells, expected)), rel=1e-9)


def test_travel_times_match_dijkstra(spark, odd_dir):
    adjacency, outflow = defaultdict(list), Counter()
    for edge in compute_reference_edges(odd_dir):
        seconds = (
            haversine(*get_cell_centre(edge.from_cell), *get_cell_centre(edge.to_cell))
            / edge.speed_mps
        )
        adjacency[edge.from_cell].append((seconds, edge.to_cell))
        outflow[edge.from_cell] += edge.n_moves
    expected = {}
    for source in sorted(outflow, key=lambda cell: (-outflow[cell], cell))[:5]:
        queue = [(0.0, source)]
        while queue:
            total_seconds, cell = heapq.heappop(queue)
            if (source, cell) not in expected:
                expected[source, cell] = total_seconds
                for seconds, neighbour in adjacency[cell]:
                    heapq.heappush(queue, (total_seconds + seconds, neighbour))
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(traffic.travel_time_reach(spark, odd_dir))
    }
    assert actual == pytest.approx(expected, rel=1e-9)


def test_shortest_paths_falls_back_to_single_hops_above_shortcut_limit(monkeypatch):
    monkeypatch.setattr(graphs, "_MAX_SHORTCUT_PATHS", 0)
    edges = [(n, n + 1, 1.0) for n in range(14)] + [
        (0, 13, 99.0),
        (20, 0, 1.0),
        (0, 21, None),
    ]
    paths_df = graphs.shortest_paths(
        create_df(edges, "src INT, dst INT, cost DOUBLE"),
        create_df([(0,)], "source INT"),
    )
    assert collect_sorted_tuples(paths_df, "node", "total") == [
        (n, n) for n in range(15)
    ]


def test_flow_regions_beat_coarser_geohash_modularity_and_use_min_cell_as_id(spark):
    edges = compute_reference_edges(get_data_dir("sf0.01"))
    rows = traffic.flow_regions(spark, get_data_dir("sf0.01")).collect()
    region_by_cell = {row.cell_id: row.region_id for row in rows}
    assert (
        compute_modularity(edges, region_by_cell.get)
        > compute_modularity(edges, lambda cell: cell[:5]) + 0.05
    )
    assert all(
        region_by_cell[region_id] == region_id <= cell
        for cell, region_id in region_by_cell.items()
    )
    weighted_degrees = Counter()
    for edge in edges:
        weighted_degrees.update(
            {edge.from_cell: edge.n_moves, edge.to_cell: edge.n_moves}
        )
    assert sorted(row[:2] for row in rows) == sorted(weighted_degrees.items())


def test_finds_communities_spanning_blocks_regardless_of_row_order():
    cliques = [[f"{letter}{n}" for n in range(5)] for letter in "abc"]
    edges = [
        (*pair, 9) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges += [("a0", "b0", 1), ("b0", "c0", 1)]
    expected = [(node, clique[0]) for clique in cliques for node in clique]
    for rows in (edges, edges[::-1]):
        edges_df = create_df(rows, "src STRING, dst STRING, weight BIGINT")
        assert (
            collect_sorted_tuples(
                find_communities(edges_df, block_nodes=8), "node", "community"
            )
            == expected
        )
