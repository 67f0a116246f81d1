"""Tests for near-duplicate detection against a brute-force pairwise Jaccard reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from corpus_support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_random_text,
    load_sample_rows,
    reference_connected_components,
    words_of,
)
from support import get_data_dir, collect_sorted_tuples

from cabtrail.llm import minhash_dedup, queries
from cabtrail.llm.collisions import SimilarityConfig
from cabtrail.llm.minhash_dedup import drop_near_duplicates, find_near_duplicates
from cabtrail.llm.shingles import ShingleSets


def brute_force_dedup(texts: dict[int, str | None], shingle_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_words]) for start in starts
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 80 * len(shingles[a] | shingles[b])
    ]
    component_ids = reference_connected_components(shingles, edges)
    return sorted(
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i) for i in shingles
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("block_rows", [16, 512])
def test_components_match_brute_force(block_rows):
    rng = random.Random(11)
    base, omitted_base, passage, long_text = (
        generate_random_text(rng, n) for n in (120, 120, 60, 40_000)
    )
    edit_chain = [generate_random_text(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], rng.randint(1, 3)))
    texts = [base, base.upper(), *edit_chain]
    texts += [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(150)]
    texts += [
        apply_random_edits(rng, omitted_base, rng.randint(1, 3)) for _ in range(60)
    ]
    texts += [
        f"{passage}\n{generate_random_text(rng, rng.randint(3, 30))}" for _ in range(60)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        "a b",
        "A\tb",
        "a b c",
        "É",
        "é",
        "x " * 50,
        "x x x x",
    ]
    texts += [
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "0 2 3 4 5 6 7 8",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(enumerate(texts)), SimilarityConfig(shingle_words=4), block_rows
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(
        dict(enumerate(texts)), 4
    )


def test_large_cluster_and_shared_passage_avoid_all_pairs_comparison(monkeypatch):
    rng = random.Random(13)
    original_fn = minhash_dedup._remaining_visitors
    candidate_dfs = []
    base = generate_random_text(rng, 150)
    passage = generate_random_text(rng, 100)
    texts = [
        base,
        *[apply_random_edits(rng, base, rng.choice([1, 2, 6])) for _ in range(1_500)],
    ]
    texts += [
        f"{passage} {generate_random_text(rng, rng.randint(16, 30))}"
        for _ in range(1_500)
    ]

    def capture_candidates(postings):
        candidate_dfs.append(original_fn(postings))
        return candidate_dfs[-1]

    monkeypatch.setattr(minhash_dedup, "_remaining_visitors", capture_candidates)
    result_df = find_near_duplicates(documents(enumerate(texts)), block_rows=32)
    assert (
        950
        < result_df.filter("component_id = 0").count()
        == result_df.filter("NOT kept").count() + 1
    )
    assert candidate_dfs[0].selectExpr("coalesce(sum(bit_count(bits)), 0)").first()[
        0
    ] < len(texts)


def test_signature_collisions_match_binomial_mean_and_variance():
    rng = random.Random(12)
    texts = [generate_random_text(rng, 104) for _ in range(2_000)]
    texts += [text.rsplit(" ", 20)[0] for text in texts]
    signatures = (
        ShingleSets(pa.array(texts), 5).signatures(96, seed=0).flatten().to_numpy()
    )
    collisions = np.equal(*signatures.reshape(2, -1, 96)).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.8, rel=0.01)
    assert collisions.var() == pytest.approx(96 * 0.8 * 0.2, rel=0.1)
    assert collisions.min() >= SimilarityConfig().min_collisions > 96 / 2


def test_keeps_one_row_per_component_with_null_or_duplicate_ids():
    a, b, c = (generate_random_text(random.Random(seed), 50) for seed in range(3))
    expected = [
        (None, c, "en"),
        (1, a, "de"),
        (2, b, "en"),
        (5, None, None),
        (6, None, None),
    ]
    duplicates = [
        (None, c, "en"),
        (1, a, "en"),
        (None, b, "de"),
        (3, f"{b} more", "de"),
        (5, None, None),
    ]
    result_df = drop_near_duplicates(documents(duplicates + expected))
    assert collect_sorted_tuples(result_df, "doc_id", "text", "lang") == expected
    assert_colliding_columns_preserved(result_df)


def test_empty_input_returns_no_rows():
    assert find_near_duplicates(documents([])).collect() == []


def test_sample_data_matches_brute_force(spark):
    texts = {
        doc["doc_id"]: doc["text"] for doc in load_sample_rows("sf0.001", "documents")
    }
    assert collect_sorted_tuples(
        queries.text_duplicates(spark, get_data_dir("sf0.001"))
    ) == brute_force_dedup(texts, 4)
