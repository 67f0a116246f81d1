"""Tests for suffix array construction and line deduplication against brute-force results."""

import os
import random

import pytest
from corpus_support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    documents,
    generate_random_text,
)
from support import create_df, collect_sorted_tuples

from cabtrail.llm.line_dedup import remove_repeated_lines
from cabtrail.llm.suffix_array import build_suffix_array


def reference_line_dedup(texts: list[str], min_chars: int, min_lines: int) -> list[str]:
    seen_suffixes, results = [], []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            suffix = lines[start:]
            common_prefixes = (
                os.path.commonprefix([suffix, other]) for other in seen_suffixes
            )
            run = max(common_prefixes, key=len, default=[])
            if (
                len(run) >= min_lines
                and sum(len(line) + 1 for line in run) >= min_chars
            ):
                removed_indices.update(range(start, start + len(run)))
            seen_suffixes.append(suffix)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def test_suffix_array_and_lcps_match_naive_sort(spark):
    rng = random.Random(3)
    sequences = [tuple(rng.choices(range(3), k=rng.randint(1, 13))) for _ in range(40)]
    sequences += [(1,) * 13, sequences[0]]
    rows = [
        (i, offset, symbol)
        for i, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        suffix_array = build_suffix_array(
            create_df(rows, "sequence INT, offset INT, symbol BIGINT"), depth=13
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_suffixes = sorted({sequences[i][offset:] for i, offset, _ in rows})
    assert collect_sorted_tuples(
        suffix_array.suffixes, "sequence", "offset", "rank"
    ) == [
        (i, offset, sorted_suffixes.index(sequences[i][offset:]))
        for i, offset, _ in rows
    ]
    assert collect_sorted_tuples(suffix_array.lcps) == [
        (rank, len(os.path.commonprefix(sorted_suffixes[rank - 1 : rank + 1])))
        for rank in range(1, len(sorted_suffixes))
    ]


@pytest.mark.parametrize("min_chars, min_lines", [(20, 1), (8, 3)])
def test_removes_only_later_occurrences_of_maximal_runs(min_chars, min_lines):
    rng = random.Random(min_chars)
    common_lines = [
        "",
        "}",
        "é.",
        "a short one",
        "a line that is long enough alone",
        "x\r",
    ]
    texts = []
    for _ in range(60):
        n_lines = rng.randint(1, 14)
        lines = [
            (
                rng.choice(common_lines)
                if rng.random() < 0.8
                else generate_random_text(rng, 3)
            )
            for _ in range(n_lines)
        ]
        if texts and rng.random() < 0.3:
            lines += rng.choice(texts).split("\n")[rng.randint(0, 2) :]
        texts.append("\n".join(lines))
    rows = rng.sample(list(enumerate(texts)), len(texts))
    result = remove_repeated_lines(documents(rows), min_chars, min_lines)
    expected = reference_line_dedup(texts, min_chars, min_lines)
    assert collect_sorted_tuples(result, "doc_id", "text") == list(enumerate(expected))
    assert expected != texts


def test_handles_edge_case_rows():
    passage = generate_random_text(random.Random(4), 60)
    repeated_line = generate_random_text(random.Random(5), 60)
    rows = [(-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    unchanged_rows = [*rows, (1, f"own\n{passage}"), (1, f"own\n{passage}")]
    rows_to_dedup = [
        (None, f"{passage}\nlast"),
        (2, passage),
        (3, "\n".join([repeated_line] * 20_000)),
    ]
    result = remove_repeated_lines(documents(unchanged_rows + rows_to_dedup))
    expected = [(*row, []) for row in unchanged_rows]
    expected += [
        (None, "last", [(0, 1)]),
        (2, "", [(0, 1)]),
        (3, repeated_line, [(1, 20_000)]),
    ]
    actual = collect_sorted_tuples(result, "doc_id", "text", "removed_runs")
    assert actual == sorted(expected, key=lambda row: (row[0] is not None, row[0]))
    assert_colliding_columns_preserved(result)
    assert_no_python_udfs(result)


def test_empty_input_returns_no_rows():
    assert remove_repeated_lines(documents([])).collect() == []
