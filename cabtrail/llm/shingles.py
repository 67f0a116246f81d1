"""Word shingle sets and their MinHash signatures (Broder, 1997), computed within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cabtrail.llm.arrays import to_list_array, offsets, concat_ranges
from cabtrail.llm.texts import to_bytes, split_words

COORDINATE_BITS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    A shingle is ``n_words`` consecutive words, with ASCII letters lowercased. A shorter text yields
    a single shingle of all its words, and a text with no words yields none.
    """

    def __init__(self, texts: pa.Array, n_words: int) -> None:
        words = split_words(pc.ascii_lower(texts))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes(words.distinct)), np.uint64
        )
        # Zero-pad each text to complete short shingles and stop them from crossing into the next text.
        starts = offsets(words.sizes + n_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.sizes)] = word_hashes[words.places]
        hashes = padded
        for shift in range(1, n_words):
            hashes = hashes[:-1] * _HASH_MULTIPLIER
            hashes = (hashes ^ hashes >> np.uint64(32)) + padded[shift:]

        sizes = np.maximum(words.sizes - n_words + 1, words.sizes > 0)
        hashes = hashes[concat_ranges(starts[:-1], sizes)]
        bounds = offsets(sizes)
        for text_hashes in np.split(hashes, bounds[1:-1]):
            text_hashes.sort()
        is_duplicate = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
        is_duplicate[bounds[:-1][sizes > 0]] = False
        self.hashes = hashes[~is_duplicate]
        self.bounds = bounds - np.searchsorted(np.flatnonzero(is_duplicate), bounds)
        self.sizes = np.diff(self.bounds)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit hash of each set. Identical sets have the same fingerprint."""
        sets = np.split(self.hashes, self.bounds[1:-1])
        return pa.array(
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets], pa.binary()
        )

    def signatures(self, n_hashes: int, seed: int) -> pa.Array:
        """Return each set's MinHash signature. An empty set has an empty signature.

        The low bits of an entry store its coordinate, so one integer encodes coordinate and value.
        """
        multipliers = (
            np.random.default_rng(seed).integers(2**64, size=n_hashes, dtype=np.uint64)
            | 1
        )
        starts = self.bounds[:-1][self.sizes > 0]
        permuted = np.empty_like(self.hashes)
        min_hashes = np.empty((len(starts), n_hashes), np.uint64)
        for coordinate, multiplier in enumerate(multipliers):
            np.multiply(self.hashes, multiplier, out=permuted)
            min_hashes[:, coordinate] = np.minimum.reduceat(permuted, starts)
        entries = min_hashes.view(np.int64) << COORDINATE_BITS | np.arange(n_hashes)
        return to_list_array(entries.ravel(), n_hashes * (self.sizes > 0))
