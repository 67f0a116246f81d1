"""Mix sources to target weights by upsampling and downsampling their documents.

Each source's sampling rate is its target size divided by its actual size. Each document is emitted
``floor(rate)`` times, plus once more if a hash of its id falls below the rate's fractional part.
Only per-source aggregates are shuffled, so a dominant source causes no skew. No Python runs on
executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cabtrail.llm.documents import hash_fraction, temp_column_name, word_count
from cabtrail.llm.numbering import with_row_index
from cabtrail.scratch import restage, stage


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for allocating ``budget`` times the corpus size across sources.

    ``weights`` is either a mapping by source name, where unlisted sources get zero weight, or a
    sequence assigned round-robin to sources in code point order, nulls last. Each source's target
    is capped at ``max_repeats`` times its size, and the excess is redistributed by weight. Each
    source tries ``draws`` sampling seeds and keeps the one whose sample size is closest to its
    target, which matters for small sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 4
    seed: int = 0
    draws: int = 16


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Resample ``docs`` to the configured mixture, adding a zero-based ``copy`` index.

    Sizes are measured in words, and null or empty text counts as zero. A null ``source`` is treated
    as a regular source, and a source with no words produces no rows. Duplicate rows all count. Rows
    with the same ``doc_id`` share a sampling key, as do rows with a null id and the same text. The
    result is deterministic, and empty input produces empty output.
    """
    sampling_key = document_sampling_key()
    return repeat_documents(
        docs,
        compute_sampling_rates(docs, config, word_count(), sampling_key),
        sampling_key,
    )


def document_sampling_key() -> Column:
    """Return a document's sampling key: its id, falling back to a hash of its text."""
    return coalesce(col("doc_id").cast("bigint"), xxhash64("text"))


def compute_sampling_rates(
    docs: DataFrame, config: MixtureConfig, size: Column, sampling_key: Column
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``rate`` and the sampling ``seed`` per ``source``."""
    doc_sizes = stage(
        docs.select("source", size.alias("size"), sampling_key.alias("coin"))
    )
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_row_index(totals, [asc_nulls_last("source")], "place")
    sources = sources.withColumn("weight", _source_weight(config.weights))
    limit = (col("source_size") * config.max_repeats).cast("double")
    target = least(
        col("weight") * _solve_budget_per_weight(sources, limit, config.budget), limit
    )
    rates = sources.select(
        col("source").alias("rated"),
        "source_size",
        target.alias("target"),
        coalesce(try_divide(target, "source_size"), lit(0.0)).alias("rate"),
    )

    def evaluate_seed(seed: Column) -> Column:
        sample_size = F.sum(
            col("size") * _sample_copy_count(col("rate"), col("coin"), seed)
        )
        return struct(
            F.abs(sample_size - col("target")).alias("miss"), seed.alias("seed")
        )

    seeds = [xxhash64(lit(config.seed), lit(draw)) for draw in range(config.draws)]
    seeded_rates = (
        doc_sizes.join(rates, expr("source <=> rated"))
        .groupBy("source", "source_size", "target", "rate")
        .agg(array_min(array(*map(evaluate_seed, seeds)))["seed"].alias("seed"))
    )
    return restage(seeded_rates, doc_sizes)


def repeat_documents(
    docs: DataFrame, rates: DataFrame, sampling_key: Column
) -> DataFrame:
    """Resample ``docs`` at the rates from ``compute_sampling_rates``, adding a ``copy`` index."""
    temp_name = temp_column_name()
    sampling_params = col(temp_name)
    n_copies = _sample_copy_count(
        sampling_params["rate"], sampling_key, sampling_params["seed"]
    )
    source_matches = sampling_params["source"].eqNullSafe(col("source"))
    return (
        docs.join(rates.select(struct("*").alias(temp_name)), source_matches)
        .withColumn("copy", explode(when(n_copies > 0, sequence(lit(0), n_copies - 1))))
        .drop(temp_name)
    )


def _sample_copy_count(rate: Column, sampling_key: Column, seed: Column) -> Column:
    has_extra_copy = hash_fraction(sampling_key, seed) < rate - floor(rate)
    return floor(rate).cast("int") + has_extra_copy.cast("int")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        weight_map = map_from_arrays(
            lit(names).cast("array<string>"),
            lit([float(weights[name]) for name in names]),
        )
        default_weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            0.0
        )
        return coalesce(weight_map[col("source")], default_weight)
    return lit([float(weight) for weight in weights])[
        (col("place") % len(weights)).cast("int")
    ]


def _solve_budget_per_weight(sources: DataFrame, limit: Column, budget: float) -> float:
    """Increase the budget per unit of weight until no additional source reaches its limit."""
    unit_budget = 0.0
    while True:
        is_capped = limit <= col("weight") * unit_budget
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_unit_budget = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else unit_budget
        )
        if next_unit_budget <= unit_budget:
            return unit_budget
        unit_budget = next_unit_budget
