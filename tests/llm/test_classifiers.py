"""Toxicity and language classifier tests, including brute-force CRF checks and held-out accuracy.

The insults and languages defined here are synthetic.
"""

import random
from itertools import product

import numpy as np
import pytest
from corpus_support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_random_text,
    load_sample_rows,
)
from pyspark.sql.functions import lit
from support import get_data_dir, create_df, collect_sorted_tuples

from cabtrail.llm import queries
from cabtrail.llm.crf import TokenSequence, fit_crf, forward_backward
from cabtrail.llm.language_id import fit_language_classifier, identify_languages
from cabtrail.llm.samples import collect_balanced_sample
from cabtrail.llm.toxicity import fit_toxicity_model, score_toxicity

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["zwixpaf", "qyfföz", "vjawk"]
ALPHABETS = {"aa": "aeiklmnst", "bb": "aeoudgrst", "cc": "абвгдеёжз"}


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(13)
    emissions = rng.normal(0, 3, (40, 9))
    transitions = rng.normal(0, 3, (40, 9)) * (np.arange(9) > 0)
    tags = np.array(list(product((0, 1), repeat=9)))
    pairs = tags * np.roll(tags, 1, axis=1)
    probs = np.exp(emissions @ tags.T + transitions @ pairs.T)
    probs /= probs.sum(axis=1, keepdims=True)
    unary, pairwise = forward_backward(emissions.ravel(), transitions.ravel())
    assert unary.reshape(40, 9) == pytest.approx(probs @ tags)
    assert pairwise.reshape(40, 9)[:, 1:] == pytest.approx((probs @ pairs)[:, 1:])


def test_crf_learns_span_continuation():
    # Token 2 is in a span exactly when it follows token 1, which only the transition score captures.
    feature_ids = np.tile([0, 1, 2, 0, 2], 50)
    tags = np.tile([0, 1, 1, 0, 0], 50).astype(bool)
    sequence = TokenSequence(feature_ids[None], np.arange(250) > 0)
    assert (
        (fit_crf([(sequence, tags)], epochs=200).marginals(sequence) > 0.5) == tags
    ).all()


def test_learns_toxic_spans_from_document_labels():
    rng = random.Random(14)
    vocabulary = generate_random_text(rng, 300).split()

    def generate_text(n_insults: int) -> str:
        words = rng.choices(vocabulary, k=40) + rng.choices(INSULTS, k=n_insults)
        return " ".join(rng.sample(words, len(words)))

    rows = [(i, generate_text(2 * (i % 4 == 0))) for i in range(400)] + list(
        enumerate(EDGE_CASE_TEXTS, 400)
    )
    labels = [(i, int(i % 4 == 0)) for i in range(404)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    model = fit_toxicity_model(documents(rows), create_df(labels, LABEL_SCHEMA))

    toxic_text = f"\U0001f600 {generate_text(0)} “QYFFÖZ”, {generate_text(0)} zwixpaf!"
    long_text = " ".join([generate_text(0)] * 5_000)
    rows = [
        (None, toxic_text),
        (None, toxic_text),
        (1, long_text),
        (2, f"{long_text} {generate_text(9)}"),
    ]
    result = score_toxicity(documents([*rows, *enumerate(EDGE_CASE_TEXTS, 3)]), model)
    first, second, clean, toxic_at_end, *edge_cases = collect_sorted_tuples(
        result, "doc_id", "score", "spans"
    )
    assert first == second and first[1] > 0.7
    assert [toxic_text[span.start : span.end] for span in first[2]] == [
        "QYFFÖZ",
        "zwixpaf",
    ]
    assert toxic_at_end[1] > 0.7 and toxic_at_end[2][0].start > len(long_text)
    assert all(
        0 < score < 0.1 and spans == [] for _, score, spans in [clean, *edge_cases]
    )
    assert_colliding_columns_preserved(result)


def test_generalizes_to_unseen_inflections_of_rare_stem():
    rng = random.Random(16)
    vocabulary = generate_random_text(rng, 300).split()

    def generate_text(insults: list[str]) -> str:
        words = rng.choices(vocabulary, k=40) + insults
        return " ".join(rng.sample(words, len(words)))

    def generate_inflections() -> list[str]:
        return [f"xyzzq{suffix}" for suffix in generate_random_text(rng, 4).split()]

    toxic_texts = [generate_text(rng.choices(INSULTS, k=3)) for _ in range(20)] + [
        generate_text(generate_inflections()) for _ in range(2)
    ]
    rows = list(enumerate(toxic_texts + [generate_text([]) for _ in range(160)]))
    labels = create_df([(i, int(i < len(toxic_texts))) for i, _ in rows], LABEL_SCHEMA)
    model = fit_toxicity_model(documents(rows), labels)
    result = score_toxicity(
        documents([(0, generate_text(generate_inflections())), (1, generate_text([]))]),
        model,
    )
    (_, toxic_score), (_, clean_score) = collect_sorted_tuples(
        result, "doc_id", "score"
    )
    assert toxic_score > 0.7 and clean_score < 0.1


def test_identifies_language_from_full_text():
    rng = random.Random(15)
    rows = [
        (i, generate_random_text(rng, 60, ALPHABETS[lang]), lang)
        for i, lang in enumerate([*ALPHABETS] * 20)
    ]
    rows += [(None, text, "aa") for text in EDGE_CASE_TEXTS] + [
        (99, "unlabelled", None)
    ]
    classifier = fit_language_classifier(documents(rows))
    assert classifier.languages == [*ALPHABETS] and classifier.temperature != 1
    assert 0 < np.count_nonzero(classifier.weights) < 0.05 * classifier.weights.size

    expected = {
        generate_random_text(rng, 12, alphabet).upper(): lang
        for lang, alphabet in ALPHABETS.items()
    }
    expected[
        f"{generate_random_text(rng, 50, ALPHABETS['aa'])} {generate_random_text(rng, 200_000, ALPHABETS['cc'])}"
    ] = "cc"
    expected |= dict.fromkeys(EDGE_CASE_TEXTS[:-1], "und")
    docs = documents([(None, text, "bb") for text in expected] * 2).withColumn(
        "Score", lit("x")
    )
    result = identify_languages(docs, classifier)
    actual = result.select("text", "lang_pred", "score").collect()
    assert len(actual) == 2 * len(expected)
    for text, lang, score in actual:
        assert lang == expected[text] and (
            score == 0 if lang == "und" else 0.9 < score <= 1
        )
    assert_colliding_columns_preserved(result)


def test_handles_empty_training_data_and_empty_input():
    empty_df = documents([])
    single_row_df = documents([(1, "words", "aa")])
    classifier = fit_language_classifier(empty_df)
    model = fit_toxicity_model(single_row_df, create_df([], LABEL_SCHEMA))
    assert collect_sorted_tuples(
        identify_languages(single_row_df, classifier), "lang_pred", "score"
    ) == [("und", 0)]
    assert collect_sorted_tuples(
        score_toxicity(single_row_df, model), "score", "spans"
    ) == [(0.5, [])]
    assert identify_languages(empty_df, classifier).collect() == []
    assert score_toxicity(empty_df, model).collect() == []


@pytest.mark.parametrize("text", ["words", "?!"])
@pytest.mark.parametrize("toxic", [0, 1])
def test_predicts_label_of_single_training_example(text, toxic):
    docs = documents([(1, text, "aa")])
    model = fit_toxicity_model(docs, create_df([(1, toxic)], LABEL_SCHEMA))
    assert round(score_toxicity(docs, model).first().score) == toxic


def test_balanced_sample_respects_limits_and_keeps_rare_labels():
    rows = [(i, f"text {i:05}", "rare" if i < 3 else "common") for i in range(5_000)]
    rows += [(7, "copy", "common")] * 3_000
    labelled_df = create_df(rows, "doc_id INT, text STRING, label STRING")
    sample = collect_balanced_sample(labelled_df, max_docs=400, max_chars=1_000)
    assert sample.labels == ["common", "rare"] and sample.counts.tolist() == [7_997, 3]
    assert np.bincount(sample.targets).tolist() == [50, 3]


def test_toxicity_held_out_precision_and_recall(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows("sf0.1", "labels")
    }
    rows = (
        queries.toxicity_scores(spark, get_data_dir("sf0.1"))
        .filter("held_out")
        .collect()
    )
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.95
    )


def test_language_id_held_out_accuracy_and_calibration(spark):
    languages = {
        row["doc_id"]: row["lang"] for row in load_sample_rows("sf0.01", "documents")
    }
    rows = (
        queries.predicted_languages(spark, get_data_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == languages[row.doc_id] for row in rows])
    assert accuracy > 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.02)
