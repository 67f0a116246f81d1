"""A linear-chain conditional random field (Lafferty et al., 2001) for binary token tagging.

The score of a tag sequence is the sum of the feature weights of its positive tokens, plus a
transition bonus for each pair of adjacent positive tokens. Multiple texts are concatenated into
one sequence; omitting the bonus at text boundaries keeps them independent.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cabtrail.llm.ftrl import FtrlOptimizer, iter_training_batches

FEATURE_HASH_BITS = 20
_BIAS = 2**FEATURE_HASH_BITS
_BONUS = 2**FEATURE_HASH_BITS + 1
_MAX_SCORE = 50.0


class TokenSequence(NamedTuple):
    """Hashed token features. ``slots`` has a row per feature; ``follows`` is false at text starts."""

    slots: np.ndarray
    follows: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A fitted CRF: hashed feature ``weights``, a shared ``bias`` and a transition ``bonus``."""

    weights: np.ndarray
    bias: float
    bonus: float

    def marginals(self, sequence: TokenSequence) -> np.ndarray:
        """Return the marginal probability that each token is positive."""
        scores = self.weights.take(sequence.slots).sum(axis=0) + self.bias
        # Cast to float32 to hide rounding errors that depend on a text's position in the sequence.
        return forward_backward(scores, self.bonus * sequence.follows)[0].astype(
            np.float32
        )


def fit_crf(
    examples: Iterable[tuple[TokenSequence, np.ndarray]],
    epochs: int,
    l1: float = 0.5,
    l2: float = 1.0,
) -> Crf:
    """Fit a CRF by maximising conditional likelihood, with one optimiser step per sequence.

    ``l1`` suppresses features specific to single tokens in favour of widely shared ones. It is
    scaled by the number of passes; otherwise, many passes over a small dataset would outweigh it.
    """
    batches = []
    for sequence, tags in examples:
        feature_ids, slots = np.unique(sequence.slots, return_inverse=True)
        slots = slots.reshape(sequence.slots.shape).astype(
            np.min_scalar_type(len(feature_ids))
        )
        batches.append(
            (np.append(feature_ids, [_BIAS, _BONUS]), slots, sequence.follows, tags)
        )
    n_positive, n_tokens = (
        sum(count(tags) for *_, tags in batches) for count in (np.sum, len)
    )
    prior_log_odds = math.log((n_positive + 0.01) / (n_tokens - n_positive + 1))

    steps = list(iter_training_batches(batches, epochs))
    optimizer = FtrlOptimizer(
        _BONUS + 1, rate=1.0, l1=l1 * len(steps) / max(len(batches), 1), l2=l2
    )
    for feature_ids, slots, has_previous, tags in steps:
        weights = optimizer.weights(feature_ids)
        scores = weights.take(slots).sum(axis=0) + weights[-2] + prior_log_odds
        marginals, pair_marginals = forward_backward(scores, weights[-1] * has_previous)
        errors = marginals - tags
        feature_grad = np.bincount(slots.ravel(), np.tile(errors, len(slots)))
        transition_grad = (pair_marginals - (tags & np.roll(tags, 1)))[
            has_previous
        ].sum()
        optimizer.update(
            feature_ids,
            weights,
            np.append(feature_grad, [errors.sum(), transition_grad]),
        )
    weights = optimizer.weights()
    return Crf(
        weights[:_BIAS], prior_log_odds + float(weights[_BIAS]), float(weights[_BONUS])
    )


def forward_backward(
    scores: np.ndarray, transition_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities that each token is positive, and that it and its predecessor are.

    ``transition_scores[i]`` applies when tokens ``i - 1`` and ``i`` are positive; entry 0 must be 0.
    """
    emissions = np.exp(np.clip(scores.astype(np.float64), -_MAX_SCORE, _MAX_SCORE))
    transitions = np.exp(transition_scores.astype(np.float64))
    forward = _compute_forward_odds(emissions, transitions)
    backward = _compute_forward_odds(emissions[::-1], np.roll(transitions, -1)[::-1])[
        ::-1
    ]
    marginal_odds = forward * backward / emissions
    marginals = marginal_odds / (1 + marginal_odds)
    previous_odds = np.roll(forward, 1) * transitions
    return marginals, marginals * previous_odds / (1 + previous_odds)


def _compute_forward_odds(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Run the forward recursion: the odds that each token is positive, given the tokens up to it.

    The sequence is split into segments that are vectorised together, each starting from both
    possible incoming states. A short loop then propagates the actual state across segments, so the
    result is exact.
    """
    segment_len = math.isqrt(len(emissions)) // 4 + 1
    padding = (0, -len(emissions) % segment_len)
    emit, trans = (
        np.pad(x, padding).reshape(-1, segment_len).T.copy()
        for x in (emissions, transitions)
    )
    alpha_neg, alpha_pos = np.empty((2, segment_len, 2, emit.shape[1]))
    weight_neg, weight_pos = np.eye(2)[:, :, None]
    for step in range(segment_len):
        total = weight_neg + weight_pos
        scale = total[0] + total[1]
        alpha_pos[step] = weight_pos = (weight_neg + weight_pos * trans[step]) * (
            emit[step] / scale
        )
        alpha_neg[step] = weight_neg = total / scale
    boundary_odds = [0.0]
    for neg_neg, pos_neg, neg_pos, pos_pos in zip(
        *alpha_neg[-1].tolist(), *alpha_pos[-1].tolist()
    ):
        boundary_odds.append(
            (neg_pos + pos_pos * boundary_odds[-1])
            / (neg_neg + pos_neg * boundary_odds[-1])
        )
    start_odds = np.array(boundary_odds[:-1])
    odds = (alpha_pos[:, 0] + alpha_pos[:, 1] * start_odds) / (
        alpha_neg[:, 0] + alpha_neg[:, 1] * start_odds
    )
    return odds.T.ravel()[: len(emissions)]
