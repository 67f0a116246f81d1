"""Shared document conventions, and helpers for joining operator results back to documents.

A document is a row with an integer ``doc_id`` and a ``text``, both nullable. Rows that match on
both columns are the same document and get the same result. Operators that return the input columns
overwrite any that share a name with a result column and pass the rest through unchanged.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    ifnull,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return ifnull(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")


def document_key() -> Column:
    """Build a compact, non-null join key for a document. Keys sort by id, with null ids last."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("has_no_id"),
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the nullable ``doc_id`` from a document key."""
    return when(~key["has_no_id"], key["id"])


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def hash_fraction(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), func)[0]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add the given fields of ``struct_col`` to ``docs`` as top-level columns."""
    temp_name = temp_column_name()
    columns = {field: col(temp_name)[field] for field in fields}
    return docs.withColumn(temp_name, struct_col).withColumns(columns).drop(temp_name)


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` on ``key`` and add ``build_columns(row)``; ``row`` is null if unmatched."""
    temp_name = temp_column_name()
    result_structs = results.select(struct("*").alias(temp_name))
    joined = docs.join(result_structs, document_key() == col(temp_name)["key"], "left")
    return joined.withColumns(build_columns(col(temp_name))).drop(temp_name)
