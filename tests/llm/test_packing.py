"""Tests for tokenization and sequence packing, using round trips and a reference best-fit packer."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    load_sample_rows,
)
from support import get_data_dir, create_df, collect_sorted_tuples
from tokenizers import Tokenizer

from cabtrail.llm import queries, tokens
from cabtrail.llm.packing import OpenBins, pack_pieces


def reference_chunks(rows, tokenizer_path: str, max_length: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            chunks[doc_id, chunk_index, start, len(chunk), chunk.tobytes()] += 1
    return chunks


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_packed_chunks_round_trip_token_ids(monkeypatch, name, by_words):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 2_000)
    monkeypatch.setattr(tokens, "_MAX_KNOWN_BYTES", 20_000)
    rng = random.Random(6)
    path = queries.get_tokenizer_path(f"{name}.json")
    texts = [
        generate_random_text(rng, rng.randint(1, 90)) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [
        generate_random_text(rng, 30_000),
        "It's ΟΔΟΣ ́x y\x1cz\x85 <|endoftext|>'ll 123\x0b4",
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0]), (0, "same id")]
    chunks_df = tokens.tokenize_documents(
        documents(rows).coalesce(1), path, 1, 128, by_words
    )
    sequences = pack_pieces(
        chunks_df, 128, n_pieces=20_000, open_bins=8, lookahead=50
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ends = np.cumsum([chunk.length for chunk in row.pieces])
        assert [chunk.offset for chunk in row.pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= 128
    actual = Counter(
        (*chunk[:4], bytes(chunk.ids)) for row in sequences for chunk in row.pieces
    )
    assert actual == reference_chunks(rows, path, 128)


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_open_bins_match_reference_best_fit_with_fullest_bin_eviction(max_open):
    rng = random.Random(max_open)
    bins = OpenBins(100, max_open)
    bin_sizes = []
    for length in rng.choices(range(1, 101), k=3_000):
        offset = max((size for size in bin_sizes if size + length <= 100), default=0)
        if offset or len(bin_sizes) == max_open:
            bin_sizes.remove(offset or max(bin_sizes))
        if offset + length < 100:
            bin_sizes.append(offset + length)
        assert bins.place(length)[1] == offset
        assert len(bins.numbers()) == len(bin_sizes) <= max_open


def test_packing_breaks_ties_deterministically_and_preserves_extra_columns():
    rows = [(i, 3 + i % 2, -1) for i in range(100)]
    schema = "bin INT, length INT, offset INT"
    packed = collect_sorted_tuples(pack_pieces(create_df(rows, schema), 7, 100))
    assert packed == collect_sorted_tuples(
        pack_pieces(create_df(rows[::-1], schema).repartition(3), 7, 100)
    )
    assert len(packed) == 50
    assert {chunk.bin for _, chunks in packed for chunk in chunks} == set(range(100))


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        OpenBins(10, 2).place(11)


def test_empty_input_returns_no_rows():
    assert (
        pack_pieces(queries.build_training_pieces(documents([])), 4096, 0).collect()
        == []
    )


def test_sample_data_packing_is_lossless_and_near_optimal(spark):
    rows = queries.packed_sequences(spark, get_data_dir("sf0.01")).collect()
    texts = [
        (doc["doc_id"], doc["text"]) for doc in load_sample_rows("sf0.01", "documents")
    ]
    expected = reference_chunks(
        texts, queries.get_tokenizer_path("word_bpe_49k.json"), 4096
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*c[:4], zlib.crc32(c[4])) for c in expected
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 4096 + 1
