"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from cabtrail.llm.arrays import to_list_array, offsets, parent_indices, concat_ranges
from cabtrail.llm.texts import (
    to_bytes,
    to_strings,
    iter_chunks,
    map_batches,
    split_words,
)

PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 5 << 20
_MAX_KNOWN_BYTES = 32 << 20
_WORDS_PER_CALL = 256


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int,
    by_words: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the ids into pieces every ``max_tokens``.

    Each output row has the ``doc_id``, a zero-based ``piece`` index, its ``start`` token offset in
    the document, its ``length``, and its ``ids`` as little-endian uint32. Null text is treated as
    empty and yields one piece holding only ``eos_id``. Rows with null or duplicate ids are kept.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and only needs to be readable on the driver. If
    the tokenizer drops whitespace and never uses context across it, set ``by_words``: each task
    then encodes every distinct word once, which is several times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = (_WordEncoder if by_words else _TextEncoder)(tokenizer_json)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                ids, sizes = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(sizes), eos_id)
                yield _split_into_pieces(
                    doc_ids[: len(texts)], ids, sizes + 1, max_tokens
                )
                doc_ids = doc_ids[len(texts) :]

    typed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return map_batches(typed_docs, tokenize_partition, PIECES)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // max_tokens)
    doc_indices = parent_indices(n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    lengths = np.minimum(sizes[doc_indices] - piece_indices * max_tokens, max_tokens)
    byte_offsets = pa.array(offsets(lengths) * ID_TYPE.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


class _TextEncoder:
    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core, so the tokenizer must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        ids = [self._ids(text) for text in to_strings(texts)]
        return np.concatenate(ids), np.fromiter(map(len, ids), np.int64)

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


class _WordEncoder(_TextEncoder):
    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        # Words never contain a newline, so use it as a delimiter token to encode many in one call.
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._word_end = self._tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        cache_indices = self._learn(words.distinct.cast(pa.string()))
        ids = self._word_ids.take(cache_indices).take(words.places)
        bounds = ids.offsets.to_numpy()[offsets(words.sizes)]
        return ids.flatten().to_numpy().astype(ID_TYPE), np.diff(bounds).astype(
            np.int64
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if self._words.nbytes + self._word_ids.nbytes > _MAX_KNOWN_BYTES:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_bytes = to_bytes(new_words)
        id_chunks = [np.empty(0, ID_TYPE)]
        for start in range(0, len(word_bytes), _WORDS_PER_CALL):
            joined = b"\n".join(word_bytes[start : start + _WORDS_PER_CALL]) + b"\n"
            id_chunks.append(self._ids(joined.decode(errors="replace")))
        ids = np.concatenate(id_chunks)
        sizes = np.diff(np.flatnonzero(ids == self._word_end), prepend=-1) - 1
        new_ids = to_list_array(ids[ids != self._word_end], sizes)
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return cache_indices
