"""Datasets stored as numbered commit directories, each a standard Spark write.

Each write creates a new directory, ``commit=<number>.<kind>[.<tag>]``, and is committed once Spark
writes its ``_SUCCESS`` marker. Commits are immutable, so an interrupted write is never visible to
readers. A write whose tag is already committed is skipped, which makes retried micro-batches and
loads idempotent. Each dataset supports only one writer at a time.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, row_number
from pyspark.sql.types import StructType

from cabtrail import files

# Commits merged per streaming compaction. Three levels cover 8,000 micro-batches, about a day.
MERGED_FOLDERS = 20
_MERGED_KIND = {"append": "merge1", "merge1": "merge2", "merge2": "merge3"}
# Superseded commits are retained for this many writes so that in-flight reads can finish.
RETAINED_WRITES = 60
_MAX_LISTED_DAYS = 1_000

# Maps each dataset path to the commit directory names written by this process's streams.
_streamed: dict[str, set[str]] = defaultdict(set)


class _Commit(NamedTuple):
    number: int
    kind: str
    tag: str
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def first(self) -> int:
        """The lowest commit number this commit covers. Merge commits store it in their tag."""
        if self.kind == "append":
            return self.number
        return (
            int(self.tag.removeprefix("from-")) if self.kind.startswith("merge") else 0
        )


@dataclass
class Dataset:
    """A dataset that supports appends and full overwrites.

    If a ``day`` expression is set, the data is partitioned by it and reads include a ``day`` column.
    ``sort_by`` sorts the rows within each file so that range filters can use file statistics.
    """

    spark: SparkSession
    path: str
    schema: str
    day: Column | None = None
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df``, unless this tag is already committed."""
        self._write(df, "append", tag)

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the dataset with ``df``, unless this tag is already committed."""
        self._write(df, "replace", tag)

    def reset(self) -> None:
        """Create the dataset, or truncate it and invalidate its committed tags."""
        self._write(self._empty(self.schema), "reset", "")

    def compact(self) -> None:
        """Rewrite the dataset as a single commit, range-partitioned by the sort order."""
        self.replace(self._in_ranges(self.read()))

    def write_batch(self, df: DataFrame, tag: str, replace: bool = False) -> None:
        """Write a micro-batch tagged ``<stream>-<number>`` and compact incrementally.

        Compaction merges the stream's latest commits, so only the days they touch are rewritten.
        Superseded commits are then deleted, but only those this method wrote in this process.
        """
        owned_dirs = _streamed[self.path]
        owned_dirs.update(self._write(df, "replace" if replace else "append", tag))
        while commits := self._due_for_merging(stream=tag.rpartition("-")[0]):
            merged_df = self._in_ranges(
                self._merged([commit.path for commit in commits])
            )
            owned_dirs.update(
                self._write(
                    merged_df, _MERGED_KIND[commits[0].kind], f"from-{commits[0].first}"
                )
            )
        if len(owned_dirs) > RETAINED_WRITES:
            # A retry reads the snapshot before its tag, so that snapshot must be retained too.
            cutoff = self._number_of(tag) - RETAINED_WRITES
            retained_dirs = {commit.name for commit in self._live(cutoff)}
            for name in [
                name
                for name in owned_dirs - retained_dirs
                if name < _commit_dir_name(cutoff)
            ]:
                files.remove_folder(self.spark, f"{self.path}/{name}")
                owned_dirs.remove(name)

    def read(self, before: str = "") -> DataFrame:
        """Read the latest snapshot, or the one preceding the commit tagged ``before``, if any."""
        return self._scan(self.folders(before), self.schema)

    def read_days_of(self, df: DataFrame, before: str = "") -> DataFrame:
        """Like ``read``, but may prune the day partitions that no row of ``df`` maps to."""
        existing_df = self.read(before)
        if not self.folders(before):
            return existing_df
        days = [
            row[0] for row in df.select(self.day).distinct().take(_MAX_LISTED_DAYS + 1)
        ]
        return (
            existing_df
            if len(days) > _MAX_LISTED_DAYS
            else existing_df.filter(col("day").isin(days))
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return next(self._commits(), None) is not None

    def has(self, tag: str) -> bool:
        """Return whether this tag has been committed since the last reset."""
        return self._number_of(tag) is not None

    def generation(self) -> int:
        """Return the commit number of the latest reset, or 0 if there is none."""
        return next((commit.number for commit in self._commits("*.reset")), 0)

    def folders(self, before: str = "") -> list[str]:
        """List the snapshot's commit directories, oldest first."""
        return [commit.path for commit in self._live(self._number_of(before))][::-1]

    def obsolete_folders(self) -> list[str]:
        """List failed and superseded writes, which can be deleted while no job uses the dataset."""
        retained_paths = {
            *self.folders(),
            *[commit.path for commit in self._commits("*.reset")],
        }
        return sorted(
            attempt.path
            for attempt in self._attempts()
            if attempt.path not in retained_paths
        )

    @property
    def _partitions(self) -> list[str]:
        return [] if self.day is None else ["day"]

    def _attempts(self, name: str = "*") -> Iterator[_Commit]:
        for path in files.glob_descending(self.spark, f"{self.path}/commit={name}"):
            number, kind, *tag = path.rpartition("/commit=")[2].split(".")
            yield _Commit(int(number), kind, "".join(tag), path)

    def _commits(self, name: str = "*") -> Iterator[_Commit]:
        return filter(self._has_finished, self._attempts(name))

    def _has_finished(self, attempt: _Commit) -> bool:
        return files.exists(self.spark, f"{attempt.path}/_SUCCESS")

    def _live(self, end: int | None = None) -> Iterator[_Commit]:
        """Yield the commits that are live now, or were just before commit ``end``, newest first."""
        for attempt in self._attempts():
            if (end is None or attempt.number < end) and self._has_finished(attempt):
                if attempt.kind != "reset":
                    yield attempt
                if not (end := attempt.first):
                    return

    def _due_for_merging(self, stream: str) -> list[_Commit]:
        """Return the latest commits, oldest first, if enough share this stream and one level."""
        latest_commits = list(islice(self._live(), MERGED_FOLDERS))[::-1]
        kinds = [
            commit.kind
            for commit in latest_commits
            if commit.tag.startswith((stream, "from-"))
        ]
        return (
            latest_commits
            if any(kinds.count(kind) == MERGED_FOLDERS for kind in _MERGED_KIND)
            else []
        )

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._scan(paths, self.schema)

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        range_cols = [*self._partitions, *self.sort_by]
        return (
            df.repartitionByRange(*range_cols) if range_cols else df.hint("rebalance")
        )

    def _number_of(self, tag: str) -> int | None:
        if not re.fullmatch(r"[\w-]*", tag, re.ASCII):
            raise ValueError(f"A tag holds only letters, digits, '_' and '-': {tag!r}")
        commit = next(self._commits(f"*.{tag}"), None) if tag else None
        return commit.number if commit and commit.number > self.generation() else None

    def _stored_columns(self, df: DataFrame) -> list[Column | str]:
        return StructType.fromDDL(self.schema).names

    def _write(self, df: DataFrame, kind: str, tag: str) -> list[str]:
        """Write a commit and return ``[dir_name]``, or ``[]`` if skipped as a duplicate tag."""
        if kind in ("append", "replace") and self.has(tag):
            return []
        number = next((attempt.number for attempt in self._attempts()), 0) + 1
        dir_name = _commit_dir_name(number, kind, tag)
        day_expr = col("_day") if "_day" in df.columns else self.day
        partition_cols = [day_expr.alias(name) for name in self._partitions]
        df = df.select(*self._stored_columns(df), *partition_cols)
        if self.sort_by:
            df = df.sortWithinPartitions(*self._partitions, *self.sort_by)
        (
            df.write.format(self.file_format)
            .options(**self.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self._partitions)
            .save(f"{self.path}/{dir_name}")
        )
        return [dir_name]

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        schema += "".join(f", {name} STRING" for name in self._partitions)
        if not paths:
            return self._empty(schema)
        reader = self.spark.read.format(self.file_format).schema(schema)
        df = reader.option("basePath", self.path).load(paths)
        return df.select(StructType.fromDDL(schema).names)

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.sql(
            f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
        )


@dataclass
class KeyedTable(Dataset):
    """A merge-on-read dataset where a later commit replaces all earlier rows with the same ``key``.

    An upsert writes only the incoming rows; superseded rows are filtered out on read. The key must
    be non-null, and ``day`` must be derived from it.
    """

    key: Sequence[str] = ()

    def __post_init__(self) -> None:
        self.sort_by = self.sort_by or self.key

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Upsert ``df`` by key. A row with ``deleted`` set to true is a tombstone for its key."""
        self.append(df, tag)

    def last_arrivals(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the highest ``seq``; ``n_replaced`` counts the dropped rows.

        Deduplication and the subsequent write share one range shuffle and one sort. Each day's
        files then cover disjoint key ranges, and a skewed ID can span multiple files.
        """
        range_cols = ["_day", *self.key]
        arrival_window = Window.partitionBy(*range_cols).orderBy("seq")
        return (
            df.withColumn("_day", self.day)
            .repartitionByRange(*range_cols)
            .withColumn(
                "n_replaced", row_number().over(arrival_window).cast("bigint") - 1
            )
            .withColumn("_is_last", lead(lit(False), 1, True).over(arrival_window))
            .filter("_is_last")
            .drop("_is_last")
        )

    def read(self, before: str = "") -> DataFrame:
        """Read the latest snapshot, or the one preceding the commit tagged ``before``, if any."""
        return self._current(self.folders(before))

    def read_with_action(self) -> DataFrame:
        """Read the current rows with the last upsert's ``action``: kept, inserted or replaced."""
        paths, key_cols = self.folders(), list(self.key)
        previous_df = self._current(paths[:-1])
        unchanged_df = previous_df.join(self._writes(paths[-1:]), key_cols, "left_anti")
        existing_keys = previous_df.select(
            *key_cols, lit("replaced").alias("action")
        ).distinct()
        upserted_df = (
            self._current(paths[-1:])
            .join(existing_keys, key_cols, "left")
            .fillna("inserted", "action")
        )
        return unchanged_df.withColumn("action", lit("kept")).unionByName(upserted_df)

    def _current(self, paths: list[str]) -> DataFrame:
        return self._merged(paths).filter("NOT deleted").drop("deleted")

    def _merged(self, paths: list[str]) -> DataFrame:
        df = self._writes(paths[-1:])
        if len(paths) > 1:
            # Join only the upserted keys so that a small upsert does not shuffle a large base.
            join_keys = [*self._partitions, *self.key]
            latest_commits = (
                self._writes(paths[1:])
                .groupBy(*join_keys)
                .agg(F.max("commit").alias("commit"))
            )
            keys_match = " AND ".join(f"old.{name} = new.{name}" for name in join_keys)
            is_superseded = expr(f"{keys_match} AND old.commit < new.commit")
            previous_df = self._writes(paths[:-1]).alias("old")
            df = df.union(
                previous_df.join(
                    latest_commits.alias("new"), is_superseded, "left_anti"
                )
            )
        return df.drop("commit")

    def _stored_columns(self, df: DataFrame) -> list[Column | str]:
        deleted_col = (
            "deleted" if "deleted" in df.columns else lit(False).alias("deleted")
        )
        return [*super()._stored_columns(df), deleted_col]

    def _writes(self, paths: list[str]) -> DataFrame:
        return self._scan(paths, f"{self.schema}, deleted BOOLEAN, commit STRING")


def _commit_dir_name(number: int, *parts: str) -> str:
    return ".".join([f"commit={number:010d}", *filter(None, parts)])
