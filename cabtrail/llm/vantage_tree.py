"""Vantage-point trees (Yianilos, 1993) for batched maximum inner product search over one shard.

The inner product is not a metric, so vectors are augmented with one component that equalizes their
norms (Bachrach et al., 2014). Queries are padded with a zero. A larger product then means a smaller
Euclidean distance, for which the triangle inequality holds. A single large-norm vector would make
all others nearly indistinguishable, so a shard has one tree per narrow band of norms.

A tree is stored implicitly as a row order. A subtree is a contiguous range: its vantage point, the
half of the rows inside that point's radius, and the half outside.
"""

from typing import NamedTuple

import numpy as np

from cabtrail.llm.arrays import concat_ranges, run_starts
from cabtrail.llm.vectors import normalize_rows

LEAF_ROWS = 128
# Upper bounds on rounding error: absolute for unit-sphere distances, relative for inner products.
_DISTANCE_ERROR, _PRODUCT_ERROR = 1e-6, 1e-12
_PAIR_BATCH_SIZE = 4_096


class VantagePointTree(NamedTuple):
    """The rows of one norm band in tree order, with a radius for each vantage point."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray


def split_into_norm_bands(vectors: np.ndarray) -> list[np.ndarray]:
    """Return each band's row indices, largest norms first. Four bands span a factor of two."""
    bands = -np.round(4 * np.log2(np.linalg.norm(vectors, axis=1)))
    order = np.argsort(bands, kind="stable")
    return np.split(order, run_starts(bands[order])[1:])


def build_tree_layout(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in tree order and the corresponding radii."""
    points = _project_to_sphere(vectors)
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start > LEAF_ROWS:
            # The last row is farthest from the parent's vantage point. Extreme points split well.
            vantage = order[end - 1]
            others = order[start : end - 1]
            distances = _cosine_to_distance(points[others] @ points[vantage])
            distance_order = np.argsort(distances, kind="stable")
            order[start:end] = np.append(vantage, others[distance_order])
            radii[start] = distances[distance_order[len(others) // 2]]
            stack += _child_ranges(start, end)
    return order, radii


class TreeSearch:
    """Tracks each query's top ``k`` rows by inner product across the visited trees.

    ``scores`` and ``found`` hold the products and ids, best first with ties broken by id. Unfilled
    slots have a score of negative infinity. ``n_compared`` counts the query-row pairs compared.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> None:
        self._query_ids = ids
        self._queries = queries
        self._relaxation = relaxation
        self._query_norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.zeros((len(queries), k), np.int64)
        self.n_compared = 0

    def visit(self, tree: VantagePointTree) -> "TreeSearch":
        """Search each query's own leaf first, then all subtrees that cannot be pruned."""
        self._ids, self._vectors, self._radii = tree
        self._bound = np.linalg.norm(tree.vectors, axis=1).max() * self._query_norms
        active = np.flatnonzero(
            self.scores[:, -1] <= self._bound * (1 + _PRODUCT_ERROR)
        )
        for own_leaf_only in (True, False):
            self._descend(
                0, len(self._ids), active, np.zeros(len(active)), own_leaf_only
            )
        return self

    def _descend(
        self,
        start: int,
        end: int,
        active: np.ndarray,
        min_distance: np.ndarray,
        own_leaf_only: bool,
    ):
        """Search a subtree, given a lower bound on each ``active`` query's distance to its rows."""
        if own_leaf_only:
            should_visit = min_distance == 0
        else:
            kth_distance = _cosine_to_distance(
                self.scores[active, -1] / self._bound[active]
            )
            should_visit = (
                min_distance - _DISTANCE_ERROR
            ) * self._relaxation <= kth_distance
        active = active[should_visit]
        min_distance = min_distance[should_visit]
        if end - start <= LEAF_ROWS:
            self._offer(
                start, end, active if own_leaf_only else active[min_distance > 0]
            )
        elif len(active):
            if not own_leaf_only:
                self._offer(start, start + 1, active)
            products = np.einsum("ij,j->i", self._queries[active], self._vectors[start])
            signed_distance = (
                _cosine_to_distance(products / self._bound[active]) - self._radii[start]
            )
            for child_range, lower_bound in zip(
                _child_ranges(start, end), (signed_distance, -signed_distance)
            ):
                self._descend(
                    *child_range,
                    active,
                    np.maximum(min_distance, lower_bound),
                    own_leaf_only,
                )

    def _offer(self, start: int, end: int, active: np.ndarray) -> None:
        products = self._queries[active] @ self._vectors[start:end].T
        self.n_compared += products.size
        thresholds = self.scores[active, -1] - _PRODUCT_ERROR * self._bound[active]
        hits, columns = np.divmod(
            np.flatnonzero(products >= thresholds[:, None]), end - start
        )
        query_indices = active[hits]
        row_indices = start + columns
        is_not_self = self._query_ids[query_indices] != self._ids[row_indices]
        if is_not_self.any():
            self._keep_best(query_indices[is_not_self], row_indices[is_not_self])

    def _keep_best(self, query_indices: np.ndarray, row_indices: np.ndarray) -> None:
        unique_queries, counts = np.unique(query_indices, return_counts=True)
        k = self.scores.shape[1]
        padding = ((0, 0), (0, counts.max()))
        scores = np.pad(self.scores[unique_queries], padding, constant_values=-np.inf)
        ids = np.pad(self.found[unique_queries], padding)
        slots = np.searchsorted(unique_queries, query_indices), concat_ranges(k, counts)
        scores[slots], ids[slots] = (
            self._products(query_indices, row_indices),
            self._ids[row_indices],
        )
        top_k = np.lexsort((ids, -scores))[:, :k]
        self.scores[unique_queries] = np.take_along_axis(scores, top_k, axis=1)
        self.found[unique_queries] = np.take_along_axis(ids, top_k, axis=1)

    def _products(
        self, query_indices: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product of each query-row pair.

        Unlike in a matrix product, rounding is independent of position, so duplicates tie exactly.
        """
        batches = [
            slice(start, start + _PAIR_BATCH_SIZE)
            for start in range(0, len(row_indices), _PAIR_BATCH_SIZE)
        ]
        pairs = (
            (self._queries[query_indices[batch]], self._vectors[row_indices[batch]])
            for batch in batches
        )
        return np.concatenate([(left * right).sum(axis=1) for left, right in pairs])


def _child_ranges(start: int, end: int) -> list[tuple[int, int]]:
    middle = start + 1 + (end - start - 1) // 2
    return [(start + 1, middle), (middle, end)]


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    return normalize_rows(
        np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
