"""Queries that run each operator with production settings on the full tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    transform,
)

from cabtrail.llm import (
    embedding_dedup,
    language_id,
    likelihood,
    line_dedup,
    minhash_dedup,
    mixing,
    nearest,
    packing,
    secret_scan,
    tokens,
    toxicity,
)
from cabtrail.llm.collisions import SimilarityConfig
from cabtrail.llm.documents import in_fold, word_count
from cabtrail.llm.lattice import read_vocabulary
from cabtrail.scratch import stage

MIXTURE = mixing.MixtureConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
SEQUENCE_TOKENS = 4096
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, and add an ``ids_crc32`` checksum."""
    path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokens.tokenize_documents(
        docs, path, END_ID, SEQUENCE_TOKENS, by_words=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at cosine similarity >= 0.93 and keep one per cluster."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(embeddings, min_cosine=0.93)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = nearest.build_index(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    k = 20
    return nearest.search(index, queries, k, nearest.tune_relaxation(index, queries, k))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    row_id = monotonically_increasing_id().alias("row")
    sampling_key = mixing.document_sampling_key().alias("coin")
    doc_sizes = stage(
        docs.select(
            "doc_id", "source", word_count().alias("size"), row_id, sampling_key
        )
    )
    rates = mixing.compute_sampling_rates(doc_sizes, MIXTURE, col("size"), col("coin"))
    sampled = mixing.repeat_documents(doc_sizes, rates, col("coin"))
    sampled_sizes = sampled.groupBy("row").agg(F.sum("size").alias("taken"))
    return (
        doc_sizes.join(sampled_sizes, "row", "left")
        .join(rates.withColumnRenamed("source", "rated"), expr("source <=> rated"))
        .selectExpr(
            "doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        )
    )


def document_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under a model trained on four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    vocabulary = read_vocabulary(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    model = likelihood.fit_language_model(docs.filter(~held_out), vocabulary)
    return likelihood.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence, offset and token id checksum of each document piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = build_training_pieces(docs, tokenizer_dir).drop("ids")
    sequences = packing.pack_pieces(pieces, SEQUENCE_TOKENS, docs.count())
    packed_pieces = sequences.select("sequence_id", inline("pieces"))
    return packed_pieces.select(*pieces.columns, "sequence_id", "offset")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate line runs of at least 50 characters, keeping the first occurrence."""
    deduplicated = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "text",
        expr(
            "aggregate(removed_runs, 0L, (n, r) -> n + r.end - r.start) AS n_removed_lines"
        ),
        _format_spans(col("removed_runs")).alias("removed_runs"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's credential spans, with counts and a digest of the strong matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned = secret_scan.find_secrets(docs, whole_assignments=True)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    strong_kinds = secret_scan.STRONG_KINDS
    return scanned.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha2(_format_spans(filter_spans(*strong_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster texts at Jaccard similarity >= 80% on four-word shingles and keep one per cluster."""
    docs = read_table(spark, data_dir, "documents")
    return minhash_dedup.find_near_duplicates(
        docs, SimilarityConfig(shingle_words=4, min_percent=80)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans, training on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
        _format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, training on two thirds of the data."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    classifier = language_id.fit_language_classifier(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, classifier)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining ``fields``, start and end with colons."""
    names = [*fields, "start", "end"]
    return array_join(
        transform(spans, lambda s: concat_ws(":", *[s[n] for n in names])), ","
    )
