"""Assign global row indices in sort order without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from cabtrail.scratch import stage

# monotonically_increasing_id() stores the row offset in this many low bits, below the partition id.
_ROW_BITS = 33


def with_monotonic_id(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Stage ``df`` with increasing, non-consecutive ids. The ``order_by`` key must be unique."""
    return stage(
        df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())
    )


def make_ids_consecutive(sorted_df: DataFrame, id_col: str) -> DataFrame:
    """Renumber ``with_monotonic_id`` ids consecutively from 0, using per-partition row counts."""
    partition_id = shiftright(id_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    partition_offset = expr(f"array({', '.join(f'{start}L' for start in starts)})")[
        partition_id
    ]
    return sorted_df.withColumn(id_col, partition_offset + col(id_col) % 2**_ROW_BITS)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a zero-based row index in sort order. The ``order_by`` key must be unique."""
    return make_ids_consecutive(with_monotonic_id(df, order_by, index_col), index_col)
