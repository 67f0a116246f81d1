"""Helpers for processing texts within a task as flat arrays of words or characters.

Tasks process texts in chunks of a fixed byte size, so memory usage depends on the chunk size and
the longest single text rather than on the partition size.
"""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from cabtrail.llm.arrays import run_starts

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
# Per-row overhead added to each text's size, which also bounds the row count of a chunk.
ROW_BYTES = 64
# Unicode has no letters or digits above its fourth plane.
_CODE_POINTS = 0x40000


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, as indices into ``distinct`` in text order, and per-text word counts."""

    distinct: pa.Array
    places: np.ndarray
    sizes: np.ndarray


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``chunk_bytes`` each. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(ROW_BYTES)
    starts = run_starts((np.cumsum(sizes) - sizes) // chunk_bytes)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end].fill_null("")


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_bytes: int
) -> Column:
    """Apply ``func`` to the ``text`` column in chunks, using an Arrow UDF."""
    _set_default_batch_bytes(SparkSession.active())

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return apply_in_chunks(col("text").cast("string"))


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with a default batch size suited to document-sized rows."""
    _set_default_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def to_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Invalid UTF-8, which Spark allows, is replaced with U+FFFD."""
    return [raw.decode(errors="replace") for raw in to_bytes(texts)]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        bounds = bounds - np.searchsorted(np.flatnonzero(~is_word), bounds)
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.diff(bounds).astype(np.int64)
    )


def build_case_fold_table(categories: str) -> np.ndarray:
    """Build a lookup table that lowercases the given major Unicode categories and maps the rest to 0."""
    characters = map(chr, range(_CODE_POINTS))
    code_points = [
        ord(c.lower()[0]) * (unicodedata.category(c)[0] in categories)
        for c in characters
    ]
    return np.array(code_points, np.uint32)


def case_fold_texts(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return code points mapped through ``table`` and text lengths, with a zero padding each text end."""
    strings = to_strings(texts)
    code_points = np.frombuffer(f" {'  '.join(strings)} ".encode("utf-32-le"), "<u4")
    return (
        table.take(code_points, mode="clip"),
        np.fromiter(map(len, strings), np.int64) + 2,
    )


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Lower the Arrow batch size if unset. Spark's 64 MB default would be held several times off-heap."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
