"""Tests for the subword lattice and likelihood scores against brute-force reference implementations."""

import math
import random
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from corpus_support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    load_sample_rows,
    words_of,
)
from support import get_data_dir, collect_sorted_tuples

from cabtrail.llm import queries
from cabtrail.llm.lattice import build_subword_model, read_vocabulary
from cabtrail.llm.likelihood import fit_language_model, score_documents

WEIGHTS = {
    b" ": 2,
    b"a": 5,
    b"b": 3,
    b" a": 4,
    b"ab": 6,
    b"aba": 2,
    b" bab": 7,
    "é".encode(): 1,
}
VOCABULARY = build_subword_model(WEIGHTS, end_weight=1)
PIECES = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *WEIGHTS]))


def enumerate_segmentations(data: bytes) -> Iterator[list[int]]:
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(data[len(piece) :])
            )


def reference_score(text: str | None, probs: np.ndarray) -> float:
    normalized = b"".join(b" " + word for word in words_of(text))
    return math.log10(
        sum(probs[path].prod() for path in enumerate_segmentations(normalized))
        * probs[-1]
    )


def reference_base_scores(train_texts: list, texts: list) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_per_text = [
        [counts[token] for token in [*words_of(text), None]] for text in texts
    ]
    return [
        (
            len(freqs),
            np.count_nonzero(freqs),
            np.log10((np.array(freqs) + 0.5) / total).sum(),
        )
        for freqs in freqs_per_text
    ]


def test_expected_counts_match_brute_force():
    words = ["ababa", "bab", "é", "x", "baébab"]
    counts = np.array([3, 1, 2, 1, 5])
    expected = np.zeros(len(VOCABULARY.probabilities))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(b" " + word.encode()))
        probs = np.array([VOCABULARY.probabilities[path].prod() for path in paths])
        for path, posterior in zip(paths, probs / probs.sum()):
            np.add.at(expected, path, count * posterior)
    assert VOCABULARY.expected_counts(pa.array(words), counts) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("shipped_bytes", [0, 300, 1 << 20])
def test_scores_match_reference_for_any_broadcast_size(shipped_bytes):
    rng = random.Random(7)
    texts = [
        generate_random_text(rng, rng.randint(1, 4), "aAbbé") for _ in range(120)
    ] + EDGE_CASE_TEXTS
    train_texts = texts[::2]
    model = fit_language_model(documents(enumerate(train_texts)), VOCABULARY, steps=1)
    rows = [(None, "Ab ba"), (-1, "ab"), (-1, "ab"), *enumerate(texts)]
    actual = collect_sorted_tuples(
        score_documents(documents(rows), model, shipped_bytes)
    )
    baselines = reference_base_scores(train_texts, [text for _, text in rows])
    assert len(actual) == len(rows)
    for row, (doc_id, text), baseline in zip(actual, rows, baselines):
        score = reference_score(text, model.subwords.probabilities)
        assert row == pytest.approx((doc_id, *baseline, score))


def test_splitting_long_words_preserves_probabilities():
    rng = random.Random(8)
    log_probs = dict(zip(PIECES, np.log(VOCABULARY.probabilities)))
    words = ["".join(rng.choices("aaabbbé", k=3_000)), "ab", "ab" * 1_000]
    for word, actual in zip(words, VOCABULARY.log_probabilities(pa.array(words))):
        data, forward = f" {word}".encode(), [0.0]
        for end in range(1, len(data) + 1):
            starts = [
                start
                for start in range(max(end - 4, 0), end)
                if data[start:end] in log_probs
            ]
            forward.append(
                np.logaddexp.reduce(
                    [forward[i] + log_probs[data[i:end]] for i in starts]
                )
            )
        assert actual == pytest.approx(forward[-1], rel=1e-12)


def test_very_long_texts_and_words_do_not_underflow():
    model = fit_language_model(documents([]), VOCABULARY)
    docs = documents([(1, "x " * 300_000), (2, "x" * 70_000)])
    logp_space, logp_x, logp_end = np.log10(
        VOCABULARY.probabilities[[ord(" "), ord("x"), -1]]
    )
    assert collect_sorted_tuples(score_documents(docs, model)) == [
        pytest.approx((1, 300_001, 0, 0, 300_000 * (logp_space + logp_x) + logp_end)),
        pytest.approx((2, 2, 0, 0, logp_space + 70_000 * logp_x + logp_end)),
    ]
    assert score_documents(documents([]), model).collect() == []


def test_sample_base_scores_match_reference_and_training_improves_held_out_likelihood(
    spark,
):
    docs = sorted(
        load_sample_rows("sf0.001", "documents"), key=lambda doc: doc["doc_id"]
    )
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1 for doc in docs]
    train_texts = [
        doc["text"] for doc, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    rows = sorted(queries.document_likelihood(spark, get_data_dir("sf0.001")).collect())
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(words_of(t)) + 1 for t in train_texts)
    }
    for row, baseline in zip(
        rows, reference_base_scores(train_texts, [doc["text"] for doc in docs])
    ):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(baseline)
    held_out_words = [
        w for doc, row in zip(docs, rows) if row.held_out for w in words_of(doc["text"])
    ]
    vocabulary = read_vocabulary(queries.get_tokenizer_path("piece_bpe_32k.model"))
    unadapted_score = vocabulary.log_probabilities(
        pa.array(held_out_words)
    ).sum() / math.log(10)
    assert 0.8 * unadapted_score < sum(row.score for row in rows if row.held_out) < 0
