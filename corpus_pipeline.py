"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve their input
columns. ``run`` checkpoints each result as Parquet in the cluster's shared directory, so losing an
executor recomputes at most part of one stage. Every stage returns an empty DataFrame for empty
input. See the individual operators for how they handle nulls, ties and duplicate rows.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, length, size, when

from cabtrail.files import glob_descending
from cabtrail.llm import language_id, line_dedup, minhash_dedup, mixing, packing
from cabtrail.llm.collisions import SimilarityConfig
from cabtrail.llm.documents import WORD_PATTERN, temp_column_name
from cabtrail.llm.queries import (
    MIXTURE,
    SEQUENCE_TOKENS,
    read_table,
    build_training_pieces,
)
from cabtrail.scratch import release, short_lived, stage_and_clean_up
from cabtrail.session import build_session

MIN_LANGUAGE_SCORE = 0.65
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language confidence score.

    The classifier is trained on ``lang``. Unlabelled rows can pass, but with no labels at all, none do.
    """
    df = _rename_extra_columns(docs)
    predictions_df = language_id.identify_languages(
        df, language_id.fit_language_classifier(df)
    )
    filtered_df = predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.select(df.columns).toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, and drop any documents left blank as a result.

    ``n_chars`` is recomputed for the modified documents.
    """
    df = _rename_extra_columns(docs)
    is_modified = size("removed_runs") > 0
    deduped_df = line_dedup.remove_repeated_lines(df).filter(
        ~is_modified | col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" in df.columns:
        n_chars = length("text").cast(df.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_modified, n_chars).otherwise(col("n_chars"))
        )
    return deduped_df.select(df.columns).toDF(*docs.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, at 80% similarity on five-word shingles."""
    return minhash_dedup.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, min_percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents by source weight. Copies keep their ``doc_id``."""
    df = _rename_extra_columns(docs)
    return mixing.mix_sources(df, MIXTURE).select(df.columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed document piece, with its token ``ids``. A sequence's rows are adjacent."""
    sequences_df = packing.pack_pieces(
        build_training_pieces(docs), SEQUENCE_TOKENS, docs.count()
    )
    return sequences_df.select("sequence_id", inline("pieces"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        previous_docs = docs
        docs = stage_and_clean_up(apply_stage, spark, docs, sf_dir)
        release(previous_docs)
    return docs


def run_resumably(spark: SparkSession, data_dir: str, output: str) -> str:
    """Checkpoint every stage under ``output`` and return the last stage's directory.

    Stages completed in an earlier run are skipped, so each corpus needs its own ``output``.
    Every attempt writes to a new directory prefixed with the id of its input. Deleting a stage's
    directory therefore reruns that stage and all downstream stages.
    """
    docs = read_table(spark, data_dir, "documents")
    input_id = "documents"
    for name, apply_stage in STAGES:
        attempt_prefix = f"{output}/{name}/{input_id}"
        if success_marker := next(
            glob_descending(spark, f"{attempt_prefix}-*/_SUCCESS"), None
        ):
            stage_dir = f"{output}/{name}/{success_marker.split('/')[-2]}"
        else:
            stage_dir = f"{attempt_prefix}-{uuid.uuid4().hex}"
            with short_lived():
                apply_stage(spark, docs, data_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
        input_id = stage_dir.rpartition("-")[2]
    return stage_dir


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print the folder of the packed sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of the table documents")
    parser.add_argument(
        "--output", required=True, help="folder for the results of all stages"
    )
    args = parser.parse_args(argv)
    print(run_resumably(build_session(), args.data, args.output))


def _rename_extra_columns(docs: DataFrame) -> DataFrame:
    """Give extra columns temporary names so that operator output cannot overwrite them."""
    names = [
        name if name.lower() in DOCUMENT_COLUMNS else temp_column_name()
        for name in docs.columns
    ]
    return docs.toDF(*names)


if __name__ == "__main__":
    main()
