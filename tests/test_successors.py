"""Tests that successor matching by time slice equals a global matching over all GPS fixes."""

import itertools
import math
import random
from collections import defaultdict, namedtuple

import pytest
from made_up import MIDNIGHT, Ping, create_pings_df, place
from support import create_df, collect_sorted_tuples

from cabtrail.operators import shared_ids, successors

Fix = namedtuple("Fix", "taxi_id node t x y vx vy heading is_end is_start")
FIXES_SCHEMA = (
    "taxi_id STRING, node BIGINT, t DOUBLE, x DOUBLE, y DOUBLE, vx DOUBLE, vy DOUBLE, "
    "heading DOUBLE, is_end BOOLEAN, is_start BOOLEAN"
)


def compute_reference_cost(a: Fix, b: Fix) -> float | None:
    dt, ref_time = b.t - a.t, b.t // 40 * 40
    if not (a.taxi_id == b.taxi_id and a.is_end and b.is_start and 8 <= dt <= 65):
        return None
    delta = complex(b.x - a.x, b.y - a.y)
    vel_a = complex(a.vx, a.vy)
    vel_b = complex(b.vx, b.vy)
    projected_offset = delta + vel_b * (ref_time - b.t) - vel_a * (ref_time - a.t)
    residual = abs(delta - (vel_a + vel_b) / 2 * dt)
    in_gate = max(abs(projected_offset.real), abs(projected_offset.imag)) <= 100
    if not (in_gate and residual <= 50 + 14 * dt and abs(delta) < 49.5 * dt):
        return None
    heading_penalty = (
        1 if None in (a.heading, b.heading) else 1 - math.cos(b.heading - a.heading)
    )
    return residual + 5 * dt + 100 * heading_penalty


def compute_reference_links(fixes: list[Fix]) -> list[tuple]:
    candidates = []
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for a, b in itertools.permutations(fixes, 2):
        if (cost := compute_reference_cost(a, b)) is not None:
            candidates.append((int(b.t - a.t), cost, a.node, b.node))
            outgoing[a.node].append(candidates[-1])
            incoming[b.node].append(candidates[-1])

    def sort_key(candidate: tuple) -> tuple:
        dt, cost, src, dst = candidate
        two_hop_costs = [
            cost
            + min([cost + 300, *[edge[1] for edge in edges if abs(edge[0] - dt) <= 2]])
            for edges in (incoming[src], outgoing[dst])
        ]
        return sum(two_hop_costs), src, dst

    links = {}
    for _, _, src, dst in sorted(candidates, key=sort_key):
        if src not in links and dst not in links.values():
            links[src] = dst
    return sorted(links.items())


@pytest.mark.parametrize(("slice_steps", "margin_steps"), [(20, 2), (2, 1), (1, 0)])
def test_links_are_independent_of_time_slicing(monkeypatch, slice_steps, margin_steps):
    monkeypatch.setattr(successors, "_CHUNK_FIXES", 7)
    rng, fixes = random.Random(0), []
    for node in rng.sample(range(2**60, 2**60 + 900), 900):
        motion = [rng.uniform(-400, 400) for _ in "xy"] + [
            rng.uniform(-5, 5) for _ in "xy"
        ]
        motion = (
            [*motion, rng.uniform(0, 6)] if node % 5 else [0.0, 0.0, 0.0, 0.0, None]
        )
        endpoint_flags = [rng.random() < 0.9 for _ in range(2)]
        t = 600 + rng.randrange(3_000) / 2
        fixes.append(Fix(rng.choice("AAAB"), node, t, *motion, *endpoint_flags))
    fixes.append(fixes[0]._replace(node=1, t=1e9))
    actual = successors.find_best_successors(
        create_df(fixes, FIXES_SCHEMA), 100, 65, slice_steps, margin_steps
    )
    expected = compute_reference_links(fixes)
    assert collect_sorted_tuples(actual) == expected and len(expected) > 300


def test_candidate_links_in_dense_cluster_are_not_written(spark, monkeypatch):
    pings = [
        Ping(
            "0000000",
            MIDNIGHT + 20_000 * step + 10 * n,
            *place(n % 5 * 20, n // 5 * 20),
            0,
            0.0,
        )
        for step in range(100)
        for n in range(50)
    ]
    df_class = type(spark.range(0))
    written_row_counts = []
    original_write = df_class.write.fget

    def write_spy(df):
        written_row_counts.append(df.count())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    tracks = shared_ids.assign_track_ids(create_pings_df(pings))
    assert (
        collect_sorted_tuples(tracks.groupBy("track_id", "lon", "lat").count(), "count")
        == [(100,)] * 50
    )
    assert tracks.select("track_id").distinct().count() == 50
    assert max(written_row_counts) <= len(pings)
