"""Pack document pieces into training sequences with bounded-space online best-fit bin packing.

Pieces are partitioned round-robin, regardless of id or source, and each task streams its partition
through a fixed number of open bins (Csirik and Johnson, 2001). A piece goes to the open bin with
the tightest fit. If none has room and the limit is reached, the fullest is closed to open a new one.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import ArrayType, StructType

from cabtrail.llm.arrays import to_list_array, run_starts
from cabtrail.llm.texts import map_batches

_MIN_PIECES_PER_TASK = 8_000
_BIN_BITS = 36


class OpenBins:
    """Up to ``max_open`` open bins, indexed by a bitset: bit ``n`` means a bin has ``n`` tokens free."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._spaces = 0
        self._bins_by_space = defaultdict(list)
        self._n_open = self._n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit bin and return the bin id and the piece's offset in it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._n_open == self._max_open:
                self._take(_lowest_set_bit(self._spaces))
            bin_id, free_space = self._n_bins, self._capacity
            self._n_bins += 1
        if free_space > length:
            self._bins_by_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def numbers(self) -> list[int]:
        """Return the ids of the bins that are still open."""
        return [bin_id for bins in self._bins_by_space.values() for bin_id in bins]

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._n_open -= 1
        return bins.pop()


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int,
    n_pieces: int,
    open_bins: int = 1024,
    lookahead: int = 2500,
) -> DataFrame:
    """Pack pieces into sequences of at most ``max_tokens``, returning ``sequence_id`` and ``pieces``.

    Every input row, including duplicates, is packed exactly once and keeps its columns. It must
    have a ``length`` from 1 to ``max_tokens`` and gains an ``offset``; pieces are contiguous within
    a sequence. Each task reads up to ``lookahead`` pieces at a time and packs the longest first.
    Ties are broken by row hash, so task retries are deterministic. Empty input gives no sequences.

    ``n_pieces`` can be an estimate, such as the document count. Each task leaves its last bin
    partly empty, so small inputs use fewer tasks.
    """
    pieces = pieces.drop("offset")
    shuffle_partitions = int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = min(
        max(math.ceil(n_pieces / _MIN_PIECES_PER_TASK), 1), shuffle_partitions
    )
    piece_schema = StructType(list(pieces.schema)).add("offset", "long")
    schema = (
        StructType()
        .add("bin", "long")
        .add("pieces", ArrayType(piece_schema.toNullable()))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(max_tokens, open_bins)
        pending = []
        for batch in batches:
            for start in range(0, len(batch), lookahead):
                rows = pa.concat_batches(
                    [*pending, _assign_bins(batch[start : start + lookahead], bins)]
                )
                is_open = pc.is_in(rows["bin"], pa.array(bins.numbers(), pa.int64()))
                pending = [rows.filter(is_open)]
                yield _collect_sequences(rows.filter(pc.invert(is_open)))
        yield from map(_collect_sequences, pending)

    partitioned = pieces.repartition(n_tasks).sortWithinPartitions(
        xxhash64(*pieces.columns)
    )
    sequence_id = f"(bigint(spark_partition_id()) << {_BIN_BITS}) + bin AS sequence_id"
    return map_batches(partitioned, pack_partition, schema).selectExpr(
        sequence_id, "pieces"
    )


def _assign_bins(pieces: pa.RecordBatch, bins: OpenBins) -> pa.RecordBatch:
    pieces = pieces.sort_by([("length", "descending")])
    bin_ids, offsets = zip(*map(bins.place, pieces["length"].fill_null(0).to_pylist()))
    names = [*pieces.schema.names, "offset"]
    piece_structs = pa.StructArray.from_arrays(
        [*pieces.columns, pa.array(offsets)], names=names
    )
    return pa.record_batch({"bin": pa.array(bin_ids), "piece": piece_structs})


def _collect_sequences(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Group pieces by bin. The sort is stable, so insertion order is preserved."""
    rows = rows.sort_by("bin")
    starts = run_starts(rows["bin"].to_numpy())
    pieces = to_list_array(rows["piece"], np.diff(starts, append=len(rows)))
    return pa.record_batch({"bin": rows["bin"].take(starts), "pieces": pieces})


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
