"""Tests for source mixing: target redistribution and copy counts for each sampling rate."""

import random
from collections import Counter

import pytest
from corpus_support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    documents,
    words_of,
)
from support import get_data_dir, collect_sorted_tuples

from cabtrail.llm import queries
from cabtrail.llm.documents import word_count
from cabtrail.llm.mixing import (
    MixtureConfig,
    document_sampling_key,
    mix_sources,
    compute_sampling_rates,
)


def reference_redistributed_targets(
    sizes: dict, weight_cycle: tuple, budget: float, max_repeats: int
) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_repeats * sizes[s]
            for s in targets
            if targets[s] > max_repeats * sizes[s]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def test_targets_match_reference_redistribution():
    rng = random.Random(1)
    sources = ["hot"] * 9 + [None, "", "B", "a", "é", "￿", "\U0001f600"]
    rows = [
        (i, "w " * rng.randint(0, 40), None, rng.choice(sources)) for i in range(600)
    ]
    rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS] + [
        (700, None, None, "wordless")
    ]
    rows += [rows[0], (701, "long " * 200_000, None, "hot")]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    rates = compute_sampling_rates(
        documents(rows), queries.MIXTURE, word_count(), document_sampling_key()
    ).collect()
    assert {row.source: row.source_size for row in rates} == sizes
    assert {row.source: row.target for row in rates} == pytest.approx(
        reference_redistributed_targets(sizes, (3, 1, 2), 1.5, 2)
    )


def test_repeats_integer_part_of_rate_and_samples_fractional_part():
    docs_df = documents(
        (i, "five words are in here", None, "abc"[i % 3]) for i in range(3_000)
    )
    config = MixtureConfig({"a": 9, "b": 1}, budget=2.5 / 3, draws=1)
    mixed_df = mix_sources(docs_df, config)
    mixed_rows = collect_sorted_tuples(mixed_df, "source", "doc_id", "copy")
    copy_counts = Counter((source, copy) for source, _, copy in mixed_rows)
    assert set(copy_counts) == {("a", 0), ("a", 1), ("a", 2), ("b", 0)}
    assert copy_counts["a", 0] == copy_counts["a", 1] == 1_000
    assert 200 < copy_counts["a", 2] < 300 and 200 < copy_counts["b", 0] < 300
    assert (
        collect_sorted_tuples(
            mix_sources(docs_df.repartition(5), config), "source", "doc_id", "copy"
        )
        == mixed_rows
    )
    assert_colliding_columns_preserved(mixed_df)
    assert_no_python_udfs(mixed_df)


def test_documents_with_null_ids_are_sampled_independently():
    docs_df = documents((None, f"text {i}", None, "web") for i in range(1_000))
    assert 1_475 < mix_sources(docs_df, queries.MIXTURE).count() < 1_525


def test_edge_case_rows_are_upsampled_to_max_repeats():
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "twice")] * 2
    mixed_df = mix_sources(
        documents(rows), MixtureConfig({None: 1}, budget=9, max_repeats=2)
    )
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "text")) == Counter(
        rows * 2
    )


def test_empty_input_returns_no_rows():
    assert mix_sources(documents([]), queries.MIXTURE).count() == 0


def test_sample_data_sources_are_within_tolerance_of_targets(spark):
    rows = queries.source_mixture(spark, get_data_dir("sf0.01")).collect()
    sampled_words = Counter()
    for row in rows:
        assert row.taken in (0, row["size"], 2 * row["size"])
        sampled_words[row.source_size, row.target] += row.taken
    assert len(rows) == 1_000
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(r["size"] for r in rows)
    )
    assert all(
        abs(n_words - target) < 0.05 * target
        for (_, target), n_words in sampled_words.items()
    )
