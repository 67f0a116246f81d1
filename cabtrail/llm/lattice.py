"""Segmentation lattices over a subword vocabulary.

Under a unigram model (Kudo, 2018), the probability of a segmentation is the product of its piece
probabilities, and the probability of a text is the sum over all segmentations. Pieces never span
whitespace, so that sum factorises over words. The forward and backward passes are vectorised across
many words, one byte position at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cabtrail.llm.arrays import offsets, parent_indices, concat_ranges, run_starts
from cabtrail.llm.texts import to_bytes

_WORD_START = "▁"
_CHUNK_BYTES = 1 << 17
_PART_BYTES = 256
_NOWHERE, _ROOT = 0, 1


@dataclass(frozen=True)
class SubwordModel:
    """A unigram model with one probability per piece, followed by the end-of-text probability.

    Pieces are byte strings stored in a ``trie`` that branches on nibbles. ``piece_at`` maps each
    trie node to the piece that ends there, or -1. ``may_join[a, b]`` is true if any piece contains
    byte ``a`` immediately followed by byte ``b``.
    """

    trie: np.ndarray
    piece_at: np.ndarray
    may_join: np.ndarray
    probabilities: np.ndarray

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all segmentations."""
        log_probs = np.zeros(len(words))
        for word_ids, lattice in self._lattices(words):
            np.add.at(log_probs, word_ids, lattice.forward()[lattice.last_nodes])
        return log_probs

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``counts``."""
        expected = np.zeros(len(self.probabilities))
        for word_ids, lattice in self._lattices(words):
            alpha = lattice.forward()
            beta = lattice.backward()
            beta += (np.log(counts[word_ids]) - alpha[lattice.last_nodes])[
                parent_indices(lattice.sizes)
            ]
            edge_counts = np.exp(
                alpha[lattice.starts] + lattice.weights + beta[lattice.ends]
            )
            expected += np.bincount(lattice.pieces, edge_counts, len(expected))
        return expected

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, "_Lattices"]]:
        """Split words into parts and yield each chunk's source word indices and lattices."""
        parts = [b" " + raw for raw in to_bytes(words)]
        word_ids = [np.arange(len(words))]
        for word_id in np.flatnonzero(pc.binary_length(words).to_numpy() > _PART_BYTES):
            parts[word_id], *extra_parts = self._independent_parts(parts[word_id])
            parts += extra_parts
            word_ids.append(np.full(len(extra_parts), word_id))
        word_ids = np.concatenate(word_ids)
        starts = offsets(np.fromiter(map(len, parts), np.int64))[:-1]
        for start, end in pairwise([*run_starts(starts // _CHUNK_BYTES), len(parts)]):
            yield word_ids[start:end], _Lattices(self, parts[start:end])

    def _independent_parts(self, word: bytes) -> list[bytes]:
        """Split a long word at boundaries no piece can span, so its probability factorises."""
        data = np.frombuffer(word, np.uint8)
        boundaries = np.flatnonzero(~self.may_join[data[:-1], data[1:]]) + 1
        split_points = boundaries[run_starts(boundaries // _PART_BYTES)]
        return [
            word[start:end] for start, end in pairwise([0, *split_points, len(word)])
        ]


def build_subword_model(weights: dict[bytes, float], end_weight: float) -> SubwordModel:
    """Build a model from piece weights, adding any missing single-byte pieces.

    A space marks the start of a word.
    """
    weights = (
        dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
        | weights
    )
    children, terminal_nodes = {}, []
    for piece in weights:
        node = _ROOT
        for nibble in piece.hex():
            node = children.setdefault(16 * node + int(nibble, 16), len(children) + 2)
        terminal_nodes.append(node)
    piece_at = np.full(len(children) + 2, -1, np.int32)
    piece_at[terminal_nodes] = np.arange(len(weights))
    trie = np.full(16 * len(piece_at), _NOWHERE, np.int32)
    trie[list(children)] = list(children.values())
    may_join = np.zeros((256, 256), bool)
    for pair in {pair for piece in weights for pair in pairwise(piece)}:
        may_join[pair] = True
    all_weights = np.array([*weights.values(), end_weight])
    return SubwordModel(trie, piece_at, may_join, all_weights / all_weights.sum())


def read_vocabulary(model_file: str) -> SubwordModel:
    """Load the pieces and scores of a SentencePiece vocabulary, lowercasing ASCII letters.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so the
    ranks are converted to probabilities using Zipf's law.
    """
    vocabulary = SentencePieceProcessor(model_file=model_file)
    special_checks = (vocabulary.is_control, vocabulary.is_unknown, vocabulary.is_byte)
    ids = [
        i
        for i in range(len(vocabulary))
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([vocabulary.get_score(i) for i in ids])
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    raw_weights = 1 / ranks if (scores == scores.round()).all() else np.exp(scores)
    weights = {}
    for token, probability in zip(
        vocabulary.id_to_piece(ids), raw_weights / raw_weights.sum()
    ):
        piece = token.replace(_WORD_START, " ").encode().lower()
        if b" " not in piece[1:]:
            weights[piece] = weights.get(piece, 0.0) + probability
    return build_subword_model(weights, end_weight=1e-3)


class _Lattices:
    """A batch of lattices, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, model: SubwordModel, parts: list[bytes]) -> None:
        # Use a space as the sentinel at each part's last node, since no piece can extend into one.
        data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
        self.sizes = np.fromiter(map(len, parts), np.int64) + 1
        self.last_nodes = offsets(self.sizes)[1:] - 1
        self._depth = concat_ranges(0, self.sizes).astype(
            np.min_scalar_type(self.sizes.max())
        )
        by_depth = np.argsort(self._depth, kind="stable")
        self._turn = np.empty(len(data), np.int64)
        self._turn[by_depth] = np.arange(len(data))

        starts = np.delete(by_depth, self._turn[self.last_nodes])
        nodes, edges = np.full(len(starts), _ROOT), []
        while len(starts):
            length = len(edges) + 1
            byte = data[starts + (length - 1)]
            nodes = model.trie.take(
                16 * model.trie.take(16 * nodes + (byte >> 4)) + (byte & 15)
            )
            active = np.flatnonzero(nodes != _NOWHERE)
            starts, nodes = starts[active], nodes[active]
            pieces = model.piece_at.take(nodes)
            matched = np.flatnonzero(pieces >= 0)
            edges.append((starts[matched], starts[matched] + length, pieces[matched]))
        self.starts, self.ends, self.pieces = map(np.concatenate, zip(*edges))
        self.weights = np.log(model.probabilities).take(self.pieces)

    def forward(self) -> np.ndarray:
        """Return the log of the total path probability from the word's start to each node."""
        return self._sweep(self.starts, self.ends, self._turn[self.ends])

    def backward(self) -> np.ndarray:
        """Return the log of the total path probability from each node to the word's end."""
        return self._sweep(self.ends, self.starts, -self._turn[self.starts])

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, sort_keys: np.ndarray
    ) -> np.ndarray:
        order = np.argsort(sort_keys, kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = self.weights[order]
        first_edges = run_starts(targets)
        nodes = targets[first_edges]
        bounds = np.append(first_edges, len(targets))
        log_probs = np.zeros(len(self._depth))
        for first, last in pairwise(
            [*run_starts(self._depth[nodes]).tolist(), len(nodes)]
        ):
            start, end = bounds[first], bounds[last]
            scores = log_probs[sources[start:end]] + weights[start:end]
            log_probs[nodes[first:last]] = np.logaddexp.reduceat(
                scores, bounds[first:last] - start
            )
        return log_probs
