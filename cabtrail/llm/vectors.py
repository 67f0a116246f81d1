"""Vector validation, conversion and normalization shared by the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)


def deduplicate_embeddings(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``vec_id`` with its ``vector``, ``dims`` and ``extra_cols``.

    The vector is null if the id is null, or if the ``embedding`` is null, empty, all zeros or has a
    null or non-finite component. For duplicate ids, the row with the greatest vector is kept.
    """
    vector = expr(
        f"IF(vec_id IS NOT NULL AND {_IS_VALID_EMBEDDING}, embedding, NULL) AS vector"
    )
    return (
        embeddings.select(col("vec_id").cast("bigint"), vector, *extra_cols)
        .groupBy("vec_id")
        .agg(F.max(struct("vector", *extra_cols)).alias("greatest"))
        .selectExpr("vec_id", "greatest.*", "array_size(greatest.vector) AS dims")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one vector per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that squaring cannot overflow."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
