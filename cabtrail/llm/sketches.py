"""SimHash sketches of vectors (Charikar, 2002) and random permutations of their bits.

Each sketch bit records which side of a random hyperplane a vector lies on. The probability that
two vectors differ in a bit is their angle divided by pi, regardless of dimension.
"""

import math
from dataclasses import dataclass

import numpy as np

SKETCH_BITS = 256
KEY_BITS = 48


@dataclass(frozen=True)
class PassPlan:
    """A multi-pass LSH plan. Each row of ``orders`` lists the bits that form one pass's sort key.

    Vectors whose keys share the first ``run_bits`` bits belong to the same run. Pairs whose
    sketches have a Hamming distance above ``max_differing`` are treated as unrelated.
    """

    orders: np.ndarray
    run_bits: int
    max_differing: int
    seed: int

    def sides(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the sketch of each row, as one boolean per bit."""
        shape = vectors.shape[1], SKETCH_BITS
        return vectors @ np.random.default_rng([self.seed, 1]).normal(size=shape) > 0

    def keys(self, sketches: np.ndarray, pass_indices: range) -> np.ndarray:
        """Compute each packed sketch's sort keys for the given passes."""
        bit_weights = np.zeros((SKETCH_BITS, len(pass_indices)))
        for column, pass_index in enumerate(pass_indices):
            bit_weights[self.orders[pass_index], column] = (
                2.0 ** np.arange(KEY_BITS)[::-1]
            )
        return (np.unpackbits(sketches, axis=1) @ bit_weights).astype(np.int64)

    def close_pairs(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the (``left``, ``right``) pairs whose packed sketches are within the Hamming threshold."""
        signs = np.unpackbits(sketches, axis=1).astype(np.float32) * 2 - 1
        is_close = signs[left] @ signs[right].T >= SKETCH_BITS - 2 * self.max_differing
        rows, columns = np.divmod(np.flatnonzero(is_close), max(len(right), 1))
        return np.stack([left[rows], right[columns]])

    def first_common_run(self, sketches: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the first pass in which each pair of rows shares a run, or -1 if there is none."""
        words = sketches.view(np.uint64)
        diff_bits = words[pairs[0]] ^ words[pairs[1]]
        pending = np.arange(pairs.shape[1])
        first_pass = np.full(len(pending), -1)
        for pass_index, bit_order in enumerate(self.orders):
            if not len(pending):
                break
            mask = np.packbits(
                np.isin(np.arange(SKETCH_BITS), bit_order[: self.run_bits])
            )
            prefix_differs = (diff_bits & mask.view(np.uint64)).any(axis=1)
            first_pass[pending[~prefix_differs]] = pass_index
            diff_bits = diff_bits[prefix_differs]
            pending = pending[prefix_differs]
        return first_pass


def plan_passes(
    n_rows: int, min_cosine: float, window: int, miss_rate: float, seed: int
) -> PassPlan:
    """Plan enough passes to keep the false negative rate at ``min_cosine`` within ``miss_rate``.

    A pair is found if it is within the Hamming threshold and shares a run. The prefix length is
    chosen so that a run holds about half a ``window`` of ``n_rows`` uniformly distributed vectors.
    """
    run_bits = max(math.ceil(math.log2(2 * n_rows / window)), 1)
    n = SKETCH_BITS
    p = math.acos(min_cosine) / math.pi
    distance_pmf = np.array(
        [math.comb(n, h) * p**h * (1 - p) ** (n - h) for h in range(n + 1)]
    )
    max_hamming = (
        int(np.count_nonzero(np.cumsum(distance_pmf[::-1]) > miss_rate / 10)) - 1
    )
    collision_probs = [
        math.comb(n - h, run_bits) / math.comb(n, run_bits) for h in range(n + 1)
    ]
    miss_probs = 1 - np.array(collision_probs) * (np.arange(n + 1) <= max_hamming)
    rng = np.random.default_rng([seed, 0])
    bit_orders = []
    while not bit_orders or distance_pmf @ miss_probs ** len(bit_orders) > miss_rate:
        bit_orders.append(rng.permutation(n)[:KEY_BITS])
    return PassPlan(np.array(bit_orders), run_bits, max_hamming, seed)
