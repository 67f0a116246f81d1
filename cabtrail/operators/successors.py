"""Link each GPS fix to the later fix with the same taxi id that best continues its motion.

Candidate links grow quadratically with the number of nearby fixes, so the fixes are shuffled
instead, into overlapping time slices, and each task matches its slice locally. Only candidates
that depend on fixes beyond the overlap are emitted for a second matching pass across slices.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.tiles import explode_tiles
from cabtrail.operators.graphs import greedy_matching
from cabtrail.operators.tracks import MAX_SPEED_MPS
from cabtrail.scratch import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_STEP_S = 8
_TICK_S = 40
# Tolerance around the predicted position: GPS noise, plus drift to allow for turns and stops.
_NOISE_M = 50
_DRIFT_MPS = 14
# Link cost is the prediction error in metres, plus penalties for elapsed time (to avoid skipping
# fixes) and for turning.
_WAIT_COST_MPS = 5
_TURN_COST_M = 100
# Allowed jitter in a terminal's reporting interval, and the maximum penalty for deviating from it.
_JITTER_S = 2
_OFFBEAT_COST_M = 300

_CHUNK_FIXES = 2_000
_Fixes = dict[str, np.ndarray]


def find_best_successors(
    fixes: DataFrame,
    gate_m: float,
    max_step_s: int,
    slice_steps: int = 20,
    margin_steps: int = 2,
) -> DataFrame:
    """Greedily link ``is_end`` fixes (``src``) to ``is_start`` fixes (``dst``), lowest cost first.

    Each slice spans ``slice_steps`` and also evaluates candidates starting within ``margin_steps``
    of it, both in units of ``max_step_s``. These two affect only partitioning, not the result.
    """
    slice_s = slice_steps * max_step_s
    margin_s = margin_steps * max_step_s

    def match_slice(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns(["taxi_id", "slice"]).sort_by("node")
        arrays = {name: table[name].to_numpy() for name in table.column_names}
        offset_s = arrays["t"] - key[1].as_py() * slice_s
        in_slice = (offset_s >= 0) & (offset_s < slice_s)
        in_padded_slice = (offset_s >= -margin_s) & (offset_s < slice_s + margin_s)
        src, dst, cost = _add_interval_costs(
            arrays["t"], *_build_candidate_links(arrays, gate_m, max_step_s)
        )
        is_contested = np.bincount(dst[~in_padded_slice[src]], minlength=len(table)) > 0
        order = np.lexsort((dst, src, cost))
        matched, pending = _match_greedily(
            order[in_padded_slice[src[order]]], src, dst, is_contested
        )
        matched = matched[in_slice[src[matched]]]
        pending = pending[in_slice[src[pending]]]
        output_idx = np.append(matched, pending)
        endpoints = [
            table["node"].take(endpoint[output_idx]) for endpoint in (src, dst)
        ]
        is_matched = np.arange(len(output_idx)) < len(matched)
        return pa.table(
            [*endpoints, cost[output_idx], is_matched],
            ["src", "dst", "cost", "is_taken"],
        )

    # Widen the overlap: a candidate's cost depends on the links into its src and out of its dst.
    slice_ids = explode_tiles(
        f"t - {margin_s + 2 * max_step_s}", f"t + {margin_s + max_step_s}", slice_s
    )
    conf = fixes.sparkSession.conf
    candidates = stage(
        fixes.withColumn("slice", slice_ids)
        # Slices are small but expensive to match, so their partitions must not be coalesced.
        .repartition(int(conf.get("spark.sql.shuffle.partitions")), "taxi_id", "slice")
        .groupBy("taxi_id", "slice")
        .applyInArrow(
            match_slice, "src BIGINT, dst BIGINT, cost DOUBLE, is_taken BOOLEAN"
        )
    )
    links = candidates.filter("is_taken").select("src", "dst")
    unresolved = candidates.filter("NOT is_taken").drop("is_taken")
    if unresolved.isEmpty():
        return links
    return links.union(
        greedy_matching(unresolved.join(links.select("dst"), "dst", "left_anti"))
    )


def _build_candidate_links(
    fixes: _Fixes, gate_m: float, max_step_s: int
) -> list[np.ndarray]:
    """Build candidate links and their costs, comparing fixes dead-reckoned to a common tick."""

    def extrapolate(idx: np.ndarray, tick: float) -> list[np.ndarray]:
        return [
            fixes[a][idx] + fixes[f"v{a}"][idx] * (tick * _TICK_S - fixes["t"][idx])
            for a in "xy"
        ]

    fix_tick, min_tick, max_tick = (
        np.floor((fixes["t"] + s) / _TICK_S) for s in (0, _MIN_STEP_S, max_step_s)
    )
    batches = [_compute_link_costs(fixes, np.arange(0), np.arange(0), max_step_s)]
    for tick in np.unique(fix_tick[fixes["is_start"]]):
        starts = np.flatnonzero(fixes["is_start"] & (fix_tick == tick))
        ends = np.flatnonzero(fixes["is_end"] & (min_tick <= tick) & (tick <= max_tick))
        for offset in range(0, len(ends), _CHUNK_FIXES):
            chunk = ends[offset : offset + _CHUNK_FIXES]
            end_idx, start_idx = _find_close_pairs(
                *extrapolate(chunk, tick), *extrapolate(starts, tick), gate_m
            )
            batches.append(
                _compute_link_costs(
                    fixes, chunk[end_idx], starts[start_idx], max_step_s
                )
            )
    return [np.concatenate(column) for column in zip(*batches)]


def _find_close_pairs(
    x, y, other_x, other_y, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of points from the two sets that are within ``radius`` on both axes."""
    # Complex numbers sort by their real part first: here by x strip, then by y within the strip.
    sort_keys = np.floor(other_x / (2 * radius)) + 1j * other_y
    order = np.argsort(sort_keys)
    strips = np.floor((x - radius) / (2 * radius)) + np.array([[0], [1]])
    low = np.searchsorted(sort_keys[order], strips + 1j * (y - radius)).ravel()
    sizes = (
        np.searchsorted(sort_keys[order], strips + 1j * (y + radius), "right").ravel()
        - low
    )
    idx = np.repeat(np.tile(np.arange(len(x)), 2), sizes)
    other_idx = order[
        np.arange(len(idx)) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
    ]
    is_close = np.abs(other_x[other_idx] - x[idx]) <= radius
    return idx[is_close], other_idx[is_close]


def _compute_link_costs(
    fixes: _Fixes, src: np.ndarray, dst: np.ndarray, max_step_s: int
) -> tuple:
    """Return the physically feasible links and the cost of each."""

    def delta(name: str) -> np.ndarray:
        return fixes[name][dst] - fixes[name][src]

    step_s = delta("t")
    residuals = [
        delta(a) - (fixes[f"v{a}"][src] + fixes[f"v{a}"][dst]) / 2 * step_s
        for a in "xy"
    ]
    error_m = np.hypot(*residuals)
    turn = 1 - np.nan_to_num(np.cos(delta("heading")))
    is_feasible = (step_s >= _MIN_STEP_S) & (step_s <= max_step_s)
    is_feasible &= error_m <= _NOISE_M + _DRIFT_MPS * step_s
    is_feasible &= np.hypot(delta("x"), delta("y")) < 0.99 * MAX_SPEED_MPS * step_s
    cost = error_m + _WAIT_COST_MPS * step_s + _TURN_COST_M * turn
    return (
        src[is_feasible].astype("int32"),
        dst[is_feasible].astype("int32"),
        cost[is_feasible],
    )


def _add_interval_costs(
    t: np.ndarray, src: np.ndarray, dst: np.ndarray, cost: np.ndarray
) -> tuple:
    """Add the mean cost of each link's cheapest previous and next links with the same interval."""
    step_s = (t[dst] - t[src]).astype("int32")
    stride = np.int64(step_s.max(initial=0) + _JITTER_S + 1)

    def add_adjacent_cost(
        endpoint: np.ndarray, adjacent_endpoint: np.ndarray
    ) -> np.ndarray:
        keys, inverse = np.unique(
            adjacent_endpoint * stride + step_s, return_inverse=True
        )
        min_cost = np.full(len(keys), np.inf)
        np.minimum.at(min_cost, inverse, cost)
        lookup_keys, inverse = np.unique(
            endpoint * stride + step_s, return_inverse=True
        )
        best_cost = np.full(len(lookup_keys), np.inf)
        for shift in range(-_JITTER_S, _JITTER_S + 1):
            idx = np.searchsorted(keys[:-1], lookup_keys + shift)
            np.minimum(
                best_cost,
                min_cost[idx],
                out=best_cost,
                where=keys[idx] == lookup_keys + shift,
            )
        return cost + np.minimum(best_cost[inverse], cost + _OFFBEAT_COST_M)

    return src, dst, (add_adjacent_cost(src, dst) + add_adjacent_cost(dst, src)) / 2


def _match_greedily(pending, src, dst, is_contested) -> tuple[np.ndarray, np.ndarray]:
    """Match the ``pending`` links, sorted by cost, and return matched and unresolved indices.

    A link is matched when it is the cheapest at both endpoints, unless its ``dst`` is contested
    by a link from outside the slice and its margin.
    """
    matched = []
    while not matched or len(matched[-1]):
        rank = np.arange(len(pending))
        is_match = ~is_contested[dst[pending]]
        for endpoint in (src[pending], dst[pending]):
            best_rank = np.full(len(is_contested), len(pending))
            np.minimum.at(best_rank, endpoint, rank)
            is_match &= best_rank[endpoint] == rank
        matched.append(pending[is_match])
        for endpoint in (src, dst):
            pending = pending[
                ~np.isin(endpoint[pending], endpoint[matched[-1]], kind="table")
            ]
    return np.concatenate(matched), pending
