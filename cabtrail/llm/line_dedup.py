"""Deduplicate repeated runs of lines with a suffix array, keeping the first occurrence.

Every line that occurs more than once is assigned an id. Unique lines cannot be part of a repeat, so
they split the documents into short sequences of ids. In the suffix array of those sequences, the
occurrences of a run form one longest common prefix (LCP) interval. Its earliest occurrence is the
original and the rest are duplicates.

A maximal repeat is exactly covered by its minimal qualifying runs: those that would fall below the
length thresholds without their first line or without their last. Only the intervals of these runs
are read, so the sort depth is bounded by the longest of them, regardless of repeat length. Texts
are shuffled at most once, to remove the duplicate lines. No Python runs on executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    lead,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from cabtrail.llm.documents import document_key, let, join_results
from cabtrail.llm.suffix_array import with_lcp_intervals, build_suffix_array
from cabtrail.scratch import restage, stage

RUNS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 50, min_lines: int = 1
) -> DataFrame:
    """Return every row of ``docs`` with duplicate runs of lines removed from ``text``.

    A run is removed if it has at least ``min_lines`` lines and ``min_chars`` characters (counting
    one per line ending) and the same lines also start earlier, either in a document with a smaller
    id or in the same document. Short lines are therefore removed only as part of a longer repeat,
    and the first occurrence of every line is kept. Lines are split on U+000A and compared verbatim
    using a 128-bit hash. ``removed_runs`` lists the removed ranges as zero-based line numbers with
    an exclusive ``end``.

    Null and empty texts are unchanged, and a text with all lines removed becomes empty. Null ids
    sort last, and different texts with the same id are ordered by hash. Rows with the same id and
    text are not treated as duplicates of each other. Empty input produces empty output.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        runs = result["runs"]
        kept_lines = let(split("text", "\n"), lambda lines: _remove_runs(lines, runs))
        return {
            "text": when(runs.isNull(), col("text")).otherwise(
                array_join(kept_lines, "\n")
            ),
            "removed_runs": coalesce(runs, array().cast(RUNS_SCHEMA)),
        }

    return join_results(
        docs,
        _find_duplicate_runs(docs, min_chars, min_lines).hint("shuffle_hash"),
        build_output_columns,
    )


def _find_duplicate_runs(docs: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Return each affected document's ``key`` and its maximal ``runs`` of lines to remove."""
    symbols = _build_line_sequences(docs, max(min_chars, 1), min_lines)
    suffix_array = build_suffix_array(
        symbols, symbols.agg(F.max("longest")).first()[0] or 1
    )
    runs = suffix_array.suffixes.selectExpr(
        "key", "offset", "rank", "explode(sequence(shortest, longest)) AS depth"
    )
    runs = restage(
        with_lcp_intervals(runs, suffix_array.lcps).drop("rank"),
        symbols,
        suffix_array.lcps,
    )
    position = struct("key", "offset")
    originals = stage(runs.groupBy("interval").agg(F.min(position).alias("original")))
    duplicate_lines = (
        runs.join(originals, "interval")
        .filter(position > col("original"))
        .selectExpr("key", "explode(sequence(offset, offset + depth - 1)) AS line")
        .groupBy("key")
        .agg(sort_array(collect_set("line")).alias("lines"))
    )
    starts_sql = "filter(lines, (line, i) -> NOT get(lines, i - 1) <=> line - 1)"
    ends_sql = "filter(lines, (line, i) -> NOT get(lines, i + 1) <=> line + 1)"
    runs_sql = f"zip_with({starts_sql}, {ends_sql}, (a, b) -> struct(a AS start, b + 1 AS end)) AS runs"
    return restage(duplicate_lines.selectExpr("key", runs_sql), runs, originals)


def _build_line_sequences(docs: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Encode repeated lines as symbol sequences, with the depths of the LCP intervals to read.

    The minimal qualifying runs starting at a line are ``shortest`` to ``longest`` lines long.
    """
    lines = stage(
        docs.select(document_key().alias("key"), "text")
        .select("key", posexplode(split("text", "\n")).alias("offset", "line"))
        .selectExpr(
            "key",
            "offset",
            "monotonically_increasing_id() - offset AS row",
            "length(line) + 1 AS chars",
            "xxhash64(line) AS low",
            "xxhash64(1, line) AS high",
        )
    )
    repeated = lines.groupBy("low", "high").count().filter("count > 1")
    symbol_ids = stage(
        repeated.selectExpr("low", "high", "monotonically_increasing_id() AS symbol")
    )

    doc_window = Window.partitionBy("row").orderBy("offset")
    unique_lines_before = col("offset") + 1 - row_number().over(doc_window)
    sequence_window = Window.partitionBy("row", "sequence")
    char_window = sequence_window.orderBy("start")
    required_lines = greatest(
        count("*").over(char_window.rangeBetween(0, min_chars - 1)), lit(min_lines)
    )
    can_start_run = expr(
        f"all_chars - start >= {min_chars} AND lines_left >= {min_lines}"
    )
    next_run_length = coalesce(lead("shortest").over(char_window), "lines_left")
    symbols = (
        lines.join(symbol_ids.hint("shuffle_hash"), ["low", "high"])
        .withColumn("sequence", col("row") + unique_lines_before)
        .withColumns(
            {
                "start": F.sum("chars").over(sequence_window.orderBy("offset"))
                - col("chars"),
                "all_chars": F.sum("chars").over(sequence_window),
                "lines_left": F.max("offset").over(sequence_window) - col("offset") + 1,
            }
        )
        .filter(f"all_chars >= {min_chars}")
        .withColumn("shortest", when(can_start_run, required_lines.cast("int")))
        .withColumn(
            "longest", when(can_start_run, greatest("shortest", next_run_length))
        )
        .select("key", "sequence", "offset", "symbol", "shortest", "longest")
    )
    return restage(symbols, lines, symbol_ids)


def _remove_runs(lines: Column, runs: Column) -> Column:
    starts = array_prepend(runs["end"], 0)
    ends = array_append(runs["start"], size(lines))
    return flatten(zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a)))
