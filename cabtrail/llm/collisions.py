"""Task-local inverted-index join of MinHash signatures between two blocks of documents."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from cabtrail.llm.arrays import offsets, parent_indices, concat_ranges
from cabtrail.llm.shingles import COORDINATE_BITS, ShingleSets

_SENTINEL_COORDINATE = 2**COORDINATE_BITS - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``min_percent``.

    Only pairs with enough collisions among their ``n_hashes`` MinHash values are compared. The
    false negative rate is at most ``miss_rate`` at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_hashes: int = 96
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.n_hashes < _SENTINEL_COORDINATE and 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"Use 1 to {_SENTINEL_COORDINATE - 1} hashes and 1 to 100 percent"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that satisfies ``miss_rate``, from the binomial CDF."""
        n, p = self.n_hashes, self.min_percent / 100
        cdf = accumulate(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(n))
        return max(sum(prob <= self.miss_rate for prob in cdf), 1)


def link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Match a tile's probe documents against the rest and return a spanning forest of their groups.

    Each row has ``is_probe``, ``text``, its posting ``lists`` (shortest first), and a ``group``
    identifying its known connected component. Pairs that are already connected are skipped, so a
    cluster of near-duplicates needs only one comparison per document.
    """
    tile = tile.sort_by("node")
    is_probe = tile["is_probe"].to_numpy()
    threshold = config.min_collisions
    index = _PostingLists(
        tile["lists"].combine_chunks(), ~is_probe, threshold, config.n_hashes
    )
    overlap_counter = _ShingleOverlapCounter(
        ShingleSets(tile["text"].combine_chunks(), config.shingle_words)
    )
    group_ids, first_rows, components = np.unique(
        tile["group"].to_numpy(), return_index=True, return_inverse=True
    )
    for row in np.flatnonzero(is_probe):
        candidates = index.merge_prefix(row)
        candidates = candidates[components[candidates] != components[row]]
        candidates = candidates[index.count_collisions(row, candidates) >= threshold]
        if len(candidates):
            intersection_sizes, union_sizes = overlap_counter.common_and_union(
                row, candidates
            )
            matches = candidates[
                100 * intersection_sizes >= config.min_percent * union_sizes
            ]
            components[np.isin(components, components[matches])] = components[row]
    roots = group_ids[components[first_rows]]
    return pa.table({"src": group_ids, "dst": roots}).filter(group_ids != roots)


class _PostingLists:
    """Inverted index from signature coordinate and value to documents, with prefix filtering.

    A document's prefix is all of its posting lists except the ``threshold - 1`` longest. Two
    documents with ``threshold`` collisions must collide in their prefixes, so only those lists are
    merged. The rest are probed only for the resulting candidates (Sarawagi and Kirpal, 2004).
    """

    def __init__(
        self, lists: pa.Array, is_indexed: np.ndarray, threshold: int, n_hashes: int
    ) -> None:
        sizes = lists.value_lengths().to_numpy()
        self._entries = lists.flatten().to_numpy()
        self._starts = offsets(sizes)[:-1]
        self._prefix_sizes = sizes - threshold + 1
        postings = concat_ranges(self._starts, self._prefix_sizes * is_indexed)
        postings = postings[np.argsort(self._entries[postings])]
        self._posted_entries = self._entries[postings]
        self._posted_rows = parent_indices(sizes)[postings]
        # Values unique to one document have no posting list, so use a sentinel that never matches.
        sentinels = np.arange(len(sizes)) << COORDINATE_BITS | _SENTINEL_COORDINATE
        self._signatures = np.repeat(sentinels[:, None], n_hashes, axis=1)
        self._signatures[
            parent_indices(sizes), self._entries & _SENTINEL_COORDINATE
        ] = self._entries

    def merge_prefix(self, row: int) -> np.ndarray:
        prefix = self._entries[self._starts[row] :][: self._prefix_sizes[row]]
        starts = np.searchsorted(self._posted_entries, prefix, "left")
        ends = np.searchsorted(self._posted_entries, prefix, "right")
        return np.flatnonzero(
            np.bincount(self._posted_rows[concat_ranges(starts, ends - starts)])
        )

    def count_collisions(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return np.count_nonzero(
            self._signatures[candidates] == self._signatures[row], axis=1
        )


class _ShingleOverlapCounter:
    def __init__(self, shingle_sets: ShingleSets) -> None:
        unique_hashes, self._shingles = np.unique(
            shingle_sets.hashes, return_inverse=True
        )
        self._starts = shingle_sets.bounds[:-1]
        self._sizes = shingle_sets.sizes
        self._is_marked = np.zeros(len(unique_hashes), bool)

    def common_and_union(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_shingles = self._shingles[self._starts[row] :][: self._sizes[row]]
        sizes = self._sizes[candidates]
        self._is_marked[row_shingles] = True
        is_shared = self._is_marked[
            self._shingles[concat_ranges(self._starts[candidates], sizes)]
        ]
        self._is_marked[row_shingles] = False
        intersection_sizes = np.add.reduceat(
            is_shared, offsets(sizes)[:-1], dtype=np.int64
        )
        return intersection_sizes, len(row_shingles) + sizes - intersection_sizes
