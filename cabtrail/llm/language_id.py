"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is lowercased, has its non-letters replaced with spaces, and is encoded as a TF-IDF vector
of hashed 1- to 4-grams. Weights are trained with FTRL and elastic net regularisation, and
probabilities are calibrated by temperature scaling on a holdout set.
The model has a fixed size. Inference is a single pass over the full texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabtrail.llm.arrays import to_struct_array, offsets, run_starts
from cabtrail.llm.documents import with_struct_fields
from cabtrail.llm.ftrl import FtrlOptimizer, iter_training_batches
from cabtrail.llm.samples import LabelledSample, collect_balanced_sample
from cabtrail.llm.texts import (
    ROW_BYTES,
    to_strings,
    case_fold_texts,
    build_case_fold_table,
    map_texts,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_HASH_BITS = 18
# A text's index within its chunk is packed into 32 bits with a feature slot, which limits chunk size.
_CHUNK_BYTES = 2_048 * ROW_BYTES
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Long texts are easy to classify, so train on excerpts of roughly these lengths in characters.
_EXCERPT_CHARS = (200, 6, 100, 12, 50, 25, 400)
_HOLDOUT_INTERVAL = 8
_BATCH_ROWS = 128
_TEMPERATURES = np.geomspace(0.05, 5, 101)


class _Vectors(NamedTuple):
    """Sparse matrix with one non-empty row per text; ``slots`` and ``values`` are in row order."""

    slots: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def summed(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, offsets(self.sizes)[:-1])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [self.summed(w.take(self.slots) * self.values) for w in weights.T]
        )

    def tf_idf(self, idf: np.ndarray) -> "_Vectors":
        # Use raw rather than log counts, so a foreign-language passage is weighted only by length.
        values = self.values * idf.take(self.slots)
        norms = np.sqrt(self.summed(values * values))
        return self._replace(values=values / np.repeat(norms, self.sizes))


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier. ``weights`` has a row per n-gram hash slot and a column per language."""

    languages: list[str]
    letters: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its probability for each text in a chunk."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            logits = (
                _count_ngrams(texts, self.letters).tf_idf(self.idf).times(self.weights)
            )
            probs = _softmax(logits[has_letter] / self.temperature)
            label_ids[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=labels.take(label_ids), score=scores)


def fit_language_classifier(
    docs: DataFrame,
    max_docs: int = 4_000,
    max_chars: int = 3_000_000,
    epochs: int = 2,
    l1: float = 0.05,
    l2: float = 0.01,
) -> LanguageClassifier:
    """Train a classifier to predict ``lang`` from ``text``, on a sample balanced by language.

    ``max_docs`` and ``max_chars`` cap the sample; increase them for dozens of languages. Rows with
    a null ``lang`` or a null or empty text are ignored, and duplicate texts count once.
    """
    labelled = docs.selectExpr(
        "doc_id", "string(text) AS text", "string(lang) AS label"
    )
    sample = collect_balanced_sample(labelled, max_docs, max_chars)
    case_fold_table = build_case_fold_table("LM")
    train, holdout = (
        list(_iter_batches(split, case_fold_table))
        for split in _split_train_holdout(sample)
    )

    doc_freq = np.zeros(2**_FEATURE_HASH_BITS, np.float32)
    for counts, _ in train:
        np.add.at(doc_freq, counts.slots, np.float32(1))
    n_examples = sum(len(targets) for _, targets in train)
    idf = np.log((1 + n_examples) / (1 + doc_freq)) + 1

    optimizer = FtrlOptimizer((len(idf), len(sample.labels)), rate=1.0, l1=l1, l2=l2)
    for counts, targets in iter_training_batches(train, epochs):
        feature_ids, slots = np.unique(counts.slots, return_inverse=True)
        vectors, weights = counts.tf_idf(idf)._replace(slots=slots), optimizer.weights(
            feature_ids
        )
        errors = _softmax(vectors.times(weights))
        errors[np.arange(len(targets)), targets] -= 1
        grad_terms = (
            np.repeat(error, vectors.sizes) * vectors.values for error in errors.T
        )
        optimizer.update(
            feature_ids,
            weights,
            np.column_stack([np.bincount(slots, term) for term in grad_terms]),
        )

    weights = np.asfortranarray(optimizer.weights())
    scored = [
        (counts.tf_idf(idf).times(weights), targets) for counts, targets in holdout
    ]
    temperature = (
        _calibrate_temperature(*map(np.concatenate, zip(*scored))) if scored else 1.0
    )
    return LanguageClassifier(sample.labels, case_fold_table, idf, weights, temperature)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, based only on ``text``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the classifier
    has no languages. Ties are broken by the code point order of the labels. Null and duplicate ids
    do not affect the result, and empty input produces empty output.
    """
    prediction = map_texts(
        classifier.predict, "lang_pred STRING, score DOUBLE", _CHUNK_BYTES
    )
    return with_struct_fields(docs, prediction, "lang_pred", "score")


def _count_ngrams(texts: pa.Array, case_fold_table: np.ndarray) -> _Vectors:
    codes, sizes = case_fold_texts(texts, case_fold_table)
    base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_HASH_BITS
    text_bits = np.repeat(base_keys[:-1], sizes)
    hashes = np.full(len(codes) + 1, _HASH_MULTIPLIER)
    keys = []
    for offset in range(min(_MAX_NGRAM_LENGTH, len(codes))):
        hashes = ((hashes ^ hashes >> 15)[:-1] + codes[offset:]) * _HASH_MULTIPLIER
        start_bits = text_bits[: len(hashes)]
        keys.append(
            (start_bits | hashes >> (32 - _FEATURE_HASH_BITS))[
                start_bits == text_bits[offset:]
            ]
        )
    keys = np.concatenate(keys)
    keys.sort()
    starts = run_starts(keys)
    unique_keys = keys[starts]
    counts = np.diff(starts, append=len(keys)).astype(np.float32)
    slots = (unique_keys & (2**_FEATURE_HASH_BITS - 1)).astype(np.int32)
    return _Vectors(slots, counts, np.diff(np.searchsorted(unique_keys, base_keys)))


def _split_train_holdout(sample: LabelledSample) -> tuple[list, list]:
    """Split the whole sample into training and holdout lists of ``(excerpt, target)`` pairs."""
    train, holdout = [], []
    n_seen = np.zeros(len(sample.labels), int)
    for text, target in zip(to_strings(sample.texts), sample.targets):
        start, sizes = 0, cycle(_EXCERPT_CHARS)
        while start < len(text):
            end = start + next(sizes)
            end = max(text.find(" ", end, end + 30), end)
            n_seen[target] += 1
            split = train if n_seen[target] % _HOLDOUT_INTERVAL else holdout
            split.append((text[start:end], target))
            start = end
    return train, holdout


def _iter_batches(
    examples: list, case_fold_table: np.ndarray
) -> Iterator[tuple[_Vectors, np.ndarray]]:
    order = np.random.default_rng(0).permutation(len(examples))
    for start in range(0, len(order), _BATCH_ROWS):
        texts, targets = zip(*(examples[i] for i in order[start : start + _BATCH_ROWS]))
        yield _count_ngrams(pa.array(texts), case_fold_table), np.array(targets)


def _calibrate_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    def log_loss(temperature: float) -> float:
        target_probs = _softmax(logits / temperature)[np.arange(len(targets)), targets]
        return -np.log(np.maximum(target_probs, 1e-300)).mean()

    return float(min(_TEMPERATURES, key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits.astype(np.float64) - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
