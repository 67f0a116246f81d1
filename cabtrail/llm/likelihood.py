"""Score documents by their marginal probability under a subword unigram model.

The pieces and their initial scores come from an existing vocabulary. Expectation maximisation (EM)
over the training words updates the scores while keeping the pieces fixed. The training word counts
also provide a word-level baseline.

The word counts grow with the corpus, so they remain a DataFrame. Only the most frequent words are
sent to tasks, up to a fixed byte limit, and the rest are looked up with a join. This keeps frequent
words out of the join keys, where they would cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    when,
)

from cabtrail.llm.arrays import to_list_array, to_struct_array, parent_indices
from cabtrail.llm.lattice import SubwordModel
from cabtrail.llm.texts import iter_chunks, map_batches, map_texts, split_words
from cabtrail.scratch import stage

SMOOTHING = 0.5
# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = ""
_CHUNK_BYTES = 5 << 20
_BYTES_PER_ENTRY = 20
_PARTIAL_SCORES_SCHEMA = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, rare ARRAY<STRING>"


@dataclass(frozen=True)
class LanguageModel:
    """A subword model and the ``count`` of each ``word`` in the training data."""

    subwords: SubwordModel
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def fit_language_model(
    docs: DataFrame,
    vocabulary: SubwordModel,
    steps: int = 2,
    prior_weight: float = 1_000.0,
) -> LanguageModel:
    """Count the tokens in ``docs`` and fit the vocabulary's scores with ``steps`` EM iterations.

    Texts are ASCII-lowercased and split on ASCII whitespace, with one end-of-text token per row.
    The original scores act as a prior worth ``prior_weight`` observed pieces, so no text has zero
    probability. The scores are unchanged if ``steps`` is 0 or ``docs`` is empty.
    """
    partial_counts = map_batches(
        docs.selectExpr("string(text) AS text"), _count_tokens, "word STRING, n BIGINT"
    )
    counts = stage(partial_counts.groupBy("word").agg(F.sum("n").alias("count")))
    end_count = when(col("word") == _END_TOKEN, col("count"))
    totals = counts.agg(F.sum("count"), F.count("*"), F.sum(end_count)).first()
    n_tokens, n_distinct, n_texts = (total or 0 for total in totals)
    subwords = vocabulary
    for _ in range(steps):
        piece_counts = _expected_counts(
            counts.filter(col("word") != _END_TOKEN), subwords
        )
        piece_counts[-1] = n_texts
        piece_counts += prior_weight * vocabulary.probabilities
        subwords = replace(subwords, probabilities=piece_counts / piece_counts.sum())
    return LanguageModel(subwords, counts, n_tokens, n_distinct, n_texts)


def score_documents(
    docs: DataFrame, model: LanguageModel, max_lookup_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the text and its end token, marginalised over all
    segmentations. ``base_score`` is the log10 probability under the word counts, with add-0.5
    smoothing and one extra bucket for all unseen words. ``n_known`` is the number of tokens seen in
    training.

    Null text is treated as empty and has only the end token. Null and duplicate ids do not affect
    scoring, and empty input produces empty output. ``max_lookup_bytes`` limits the size of the word
    count lookup sent to tasks and does not affect the result.
    """
    frequent = model.counts.filter(
        _is_frequent(model.counts, max_lookup_bytes)
    ).toArrow()
    words = frequent["word"].combine_chunks()
    counts = frequent["count"].to_numpy()
    subwords, n_texts = model.subwords, model.n_texts
    total = model.n_tokens + SMOOTHING * (model.n_distinct + 1)

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens = split_words(pc.ascii_lower(texts))
        lookup_indices = (
            pc.index_in(tokens.distinct, value_set=words).fill_null(-1).to_numpy()
        )
        count = np.append(counts, 0)[lookup_indices]
        doc_indices = parent_indices(tokens.sizes)
        is_rare = (count == 0)[tokens.places]
        n_rare = np.bincount(doc_indices[is_rare], minlength=len(texts))

        def sum_log_probs(log_probs: np.ndarray, end_prob: float) -> np.ndarray:
            return np.bincount(
                doc_indices, log_probs[tokens.places], len(texts)
            ) + math.log10(end_prob)

        base_log_probs = np.log10((count + SMOOTHING) / total) * (count > 0)
        subword_log_probs = subwords.log_probabilities(tokens.distinct) / math.log(10)
        return to_struct_array(
            n_tokens=tokens.sizes + 1,
            n_known=tokens.sizes - n_rare + (n_texts > 0),
            base_score=sum_log_probs(base_log_probs, (n_texts + SMOOTHING) / total),
            score=sum_log_probs(subword_log_probs, subwords.probabilities[-1]),
            rare=to_list_array(tokens.distinct.take(tokens.places[is_rare]), n_rare),
        )

    scored = docs.select(
        "doc_id",
        map_texts(score_batch, _PARTIAL_SCORES_SCHEMA, _CHUNK_BYTES).alias("partial"),
    )
    scored = stage(
        scored.selectExpr("doc_id", "partial.*", "monotonically_increasing_id() AS row")
    )
    smoothed_prob = (coalesce("count", lit(0)) + SMOOTHING) / total
    rare_scores = (
        scored.selectExpr("row", "explode(rare) AS word")
        .join(model.counts.hint("shuffle_hash"), "word", "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(log10(smoothed_prob)).alias("rare_score"),
        )
    )
    return scored.join(rare_scores, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(rare_known, 0) AS n_known",
        "base_score + coalesce(rare_score, 0) AS base_score",
        "score",
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
            tokens = split_words(pc.ascii_lower(texts))
            words = pa.concat_arrays(
                [tokens.distinct, pa.array([_END_TOKEN], tokens.distinct.type)]
            )
            counts = np.append(np.bincount(tokens.places), len(texts))
            yield pa.record_batch({"word": words, "n": counts})


def _expected_counts(counts: DataFrame, subwords: SubwordModel) -> np.ndarray:
    """Compute expected piece counts over all words. Each task emits one partial sum per piece."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(subwords.probabilities))
        for batch in batches:
            expected += subwords.expected_counts(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "uses": expected[expected > 0]}
        )

    partial_counts = counts.mapInArrow(run_e_step, "piece BIGINT, uses DOUBLE")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    expected = np.zeros(len(subwords.probabilities))
    expected[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return expected


def _is_frequent(counts: DataFrame, max_bytes: int) -> Column:
    """Return a predicate selecting the most frequent words that fit in ``max_bytes``.

    The cutoff comes from a log-frequency histogram with fewer than 256 buckets.
    """
    frequency_bucket = floor(4 * log2("count"))
    sizes = counts.groupBy(frequency_bucket).agg(
        F.sum(octet_length("word") + _BYTES_PER_ENTRY)
    )
    for bucket, size in sorted(sizes.collect(), reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return frequency_bucket > bucket
    return lit(True)
