"""Toxic span detection and document scoring with a token-level conditional random field (CRF).

Labels are document-level, so weak token labels are derived first: a significance test selects the
words and stems associated with toxic documents, and their occurrences in those are tagged.
The CRF learns these tags from each token's spelling and neighbours. Its forward-backward marginals
give the span offsets, and a logistic regression on their sum and density gives the score.
The model has a fixed size. Inference is a single pass over whole texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabtrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    offsets,
    parent_indices,
    run_starts,
)
from cabtrail.llm.crf import FEATURE_HASH_BITS, TokenSequence, Crf, fit_crf
from cabtrail.llm.documents import with_struct_fields
from cabtrail.llm.samples import collect_balanced_sample
from cabtrail.llm.texts import (
    iter_chunks,
    case_fold_texts,
    build_case_fold_table,
    map_texts,
)

RESULT_SCHEMA = (
    "score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, peak: FLOAT>>"
)

_CHUNK_BYTES = 1 << 18
_BATCH_BYTES = 1 << 17
_STEM_CHARS = (3, 5, 7)
_BASE = 0x100000001B3
_ODD_MIXER = np.uint64(0x9E3779B97F4A7C15)
_MIN_ODDS_RATIO, _MIN_LOG_LIKELIHOOD_RATIO = 10, 8
_SKETCH_SIZE = 16


class _Tokens:
    """A tokenized batch of texts. A token is a case-folded run of letters, marks and digits."""

    def __init__(self, texts: pa.Array, case_fold_table: np.ndarray) -> None:
        codes, lengths = case_fold_texts(texts, case_fold_table)
        boundaries = run_starts(codes > 0)[1:]
        self._origins = offsets(lengths) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.sizes = np.diff(np.searchsorted(self._starts, self._origins))
        self.owner = parent_indices(self.sizes)
        # Rolling hash: a substring's hash is a prefix-sum difference, divided by its first power.
        powers = np.cumprod(np.full(len(codes), _BASE, np.uint64))
        self._sums = np.cumsum(powers * codes)
        self._inverse_powers = powers[::-1] * np.uint64(pow(_BASE, -len(codes), 2**64))
        self._words = self._hashes(self._starts, self._ends)

    def cues(self) -> np.ndarray:
        """Return the whole-word hash and the stem hashes of each token."""
        return np.stack(
            [
                self._words,
                *(self._prefixes(n_chars) + n_chars for n_chars in _STEM_CHARS),
            ]
        )

    def phrases(self) -> np.ndarray:
        """Return the hash of the 4-gram ending at each token."""
        hashes = self._words
        for _ in range(3):
            hashes = (np.roll(hashes, 1) + self._words) * _ODD_MIXER
        return hashes

    def chain(self) -> TokenSequence:
        """Build each token's hashed CRF features: word, stems, suffix and adjacent words."""
        has_previous = np.diff(self.owner, prepend=-1) == 0
        features = [
            *self.cues(),
            self._hashes(np.maximum(self._ends - 4, self._starts), self._ends),
            np.roll(self._words, 1) * has_previous,
            np.roll(self._words * has_previous, -1),
        ]
        multipliers = np.cumprod(np.full(len(features), _ODD_MIXER))[:, None]
        return TokenSequence(
            (np.stack(features) * multipliers >> (64 - FEATURE_HASH_BITS)).view(
                np.int64
            ),
            has_previous,
        )

    def spans(self, marginals: np.ndarray) -> pa.Array:
        """Return each text's spans of consecutive tokens with a marginal of at least 0.5."""
        toxic_indices = np.flatnonzero(marginals >= 0.5)
        # Token index minus position in this array is constant along a run within one text.
        starts = run_starts(
            toxic_indices - np.arange(len(toxic_indices)) + self.owner[toxic_indices]
        )
        first = toxic_indices[starts]
        last = toxic_indices[np.roll(starts, -1) - 1]
        text_offsets = self._origins[self.owner[first]]
        spans = to_struct_array(
            start=self._starts[first] - text_offsets,
            end=self._ends[last] - text_offsets,
            peak=np.maximum.reduceat(marginals[toxic_indices], starts),
        )
        return to_list_array(
            spans, np.bincount(self.owner[first], minlength=len(self.sizes))
        )

    def evidence(self, marginals: np.ndarray) -> np.ndarray:
        """Return each text's calibration features: intercept, log toxic mass and log density.

        The marginals are squared so that low probabilities do not add up over a very long text.
        """
        mass = np.bincount(self.owner, marginals**2, len(self.sizes))
        density = 100 * mass / (self.sizes + 50)
        return np.column_stack([np.ones(len(mass)), np.log1p(mass), np.log1p(density)])

    def _prefixes(self, n_chars: int) -> np.ndarray:
        return self._hashes(
            self._starts, np.minimum(self._starts + n_chars, self._ends)
        )

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends - 1] - self._sums[starts - 1]) * self._inverse_powers[
            starts
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF token tagger (``field``) and its logistic calibration coefficients (``curve``)."""

    alphabet: np.ndarray
    field: Crf
    curve: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and toxic spans of each text in a chunk."""
        tokens = _Tokens(texts, self.alphabet)
        marginals = self.field.marginals(tokens.chain())
        score = _sigmoid((tokens.evidence(marginals) * self.curve).sum(axis=1))
        return to_struct_array(score=score, spans=tokens.spans(marginals))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 8_000,
    max_chars: int = 16_000_000,
    epochs: int = 3,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label in ``labels``.

    ``max_docs`` and ``max_chars`` limit the training sample and are split evenly between toxic and
    clean texts; scores are calibrated to the true class proportions. Null ids, null labels and null
    or empty texts are ignored. Texts are deduplicated; a document is toxic if any label says so.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("label")
    )
    sample = collect_balanced_sample(
        doc_labels.filter("doc_id IS NOT NULL"), max_docs, max_chars, docs
    )
    case_fold_table = build_case_fold_table("LMN")
    is_toxic = np.array(sample.labels, bool)[sample.targets]
    chunks = list(iter_chunks(sample.texts, _BATCH_BYTES))
    chunk_labels = np.split(
        is_toxic, np.cumsum([len(chunk) for chunk in chunks], dtype=int)
    )

    def iter_batches() -> Iterator[tuple[_Tokens, np.ndarray]]:
        return zip((_Tokens(chunk, case_fold_table) for chunk in chunks), chunk_labels)

    def label_tokens(
        tokens: _Tokens, is_toxic_text: np.ndarray
    ) -> tuple[TokenSequence, np.ndarray]:
        has_toxic_feature = np.isin(tokens.cues(), toxic_features).any(axis=0)
        return tokens.chain(), has_toxic_feature & is_toxic_text[tokens.owner]

    toxic_features = _select_toxic_features(iter_batches())
    crf = fit_crf((label_tokens(*batch) for batch in iter_batches()), epochs)
    doc_features = [
        tokens.evidence(crf.marginals(tokens.chain())) for tokens, _ in iter_batches()
    ]
    weights = (sample.counts / np.bincount(sample.targets))[sample.targets]
    coefficients = _fit_calibration_curve(
        np.concatenate([np.empty((0, 3)), *doc_features]), is_toxic, weights
    )
    return ToxicityModel(case_fold_table, crf, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability (``score``) and toxic ``spans`` to every row of ``docs``.

    A span has a ``start`` and an exclusive ``end`` in code points, and its highest marginal as
    ``peak``. Only the text is used, so null and duplicate ids have no effect. A null or empty text
    has no spans and gets the baseline score. A model trained without labels scores every text 0.5.
    Empty input produces empty output.
    """
    return with_struct_fields(
        docs, map_texts(model.predict, RESULT_SCHEMA, _CHUNK_BYTES), "score", "spans"
    )


def _select_toxic_features(batches: Iterator[tuple[_Tokens, np.ndarray]]) -> np.ndarray:
    """Select the words and stems that are strongly and significantly associated with toxic texts.

    A stem counts once per distinct word form in a text, so a few texts can identify a word family.
    Near-duplicates count once; otherwise every rare word of a much-copied text would be selected.
    """
    features_by_label = {
        False: [np.empty(0, np.uint64)],
        True: [np.empty(0, np.uint64)],
    }
    seen_ngrams = set()
    for tokens, is_toxic in batches:
        features, ngrams = tokens.cues(), tokens.phrases()
        for label, (start, end) in zip(is_toxic, pairwise(offsets(tokens.sizes))):
            sketch = set(np.unique(ngrams[start:end])[:_SKETCH_SIZE].tolist())
            if len(sketch & seen_ngrams) <= len(sketch) / 2:
                _, unique_indices = np.unique(features[0, start:end], return_index=True)
                features_by_label[label].append(
                    features[:, start + unique_indices].ravel()
                )
            seen_ngrams |= sketch
    clean_hashes, toxic_hashes = (
        np.sort(np.concatenate(features_by_label.pop(label))) for label in (False, True)
    )
    features, n_toxic = np.unique(toxic_hashes, return_counts=True)
    n_clean = np.searchsorted(clean_hashes, features, "right") - np.searchsorted(
        clean_hashes, features, "left"
    )
    base_rate = (len(toxic_hashes) + 1) / (len(toxic_hashes) + len(clean_hashes) + 2)
    toxic_rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
    toxic_log_ratio = np.log(toxic_rate / base_rate)
    clean_log_ratio = np.log((1 - toxic_rate) / (1 - base_rate))
    is_significant = (
        n_toxic * toxic_log_ratio + n_clean * clean_log_ratio
        >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    return features[
        is_significant & (toxic_log_ratio - clean_log_ratio >= np.log(_MIN_ODDS_RATIO))
    ]


def _fit_calibration_curve(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with a small L2 penalty using Newton's method."""
    weights = weights * len(weights) / max(weights.sum(), 1)
    coefficients = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(25):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - is_toxic)) + ridge @ coefficients
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
