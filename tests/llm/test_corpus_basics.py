"""Tests for the CLI, row indexing, and all queries on edge-case and empty tables."""

import pytest
from corpus_support import (
    EMBEDDING_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_colliding_columns,
)
from pyspark.sql.functions import desc, expr, lit
from support import get_data_dir, create_df, collect_sorted_tuples

from cabtrail.llm import (
    language_id,
    likelihood,
    minhash_dedup,
    queries,
    secret_scan,
    toxicity,
)
from cabtrail.llm.__main__ import QUERIES, main
from cabtrail.llm.lattice import build_subword_model
from cabtrail.llm.numbering import with_row_index


def test_cli_lists_queries_and_writes_output(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "text_duplicates" in capsys.readouterr().out
    main(
        [
            "nearest_neighbours",
            "--data",
            get_data_dir("sf0.01"),
            "--output",
            f"{tmp_path}/nearest",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/nearest").count() == 500


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, tmp_path_factory) -> tuple[str, bool]:
    """Return ``(data_dir, has_rows)`` for tables with nulls, duplicates and output name collisions."""
    data_dir = tmp_path_factory.mktemp("corpus")
    has_rows = request.param == "odd"
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id", "aa"),
        *[(9, "some words", "aa", "web")] * 2,
    ]
    vectors = [
        (0, [1.0], 1),
        (0, [1.0], 1),
        (1, [2.0], 1),
        (2, None, None),
        (None, [1.0], 1),
    ]
    labels = [(0, 1), (9, 0), (9, 0), (None, 1), (5, None)]
    output_columns = "score spans held_out kept length piece taken copy x n r s".split()
    for name, df in {
        "documents": documents(texts),
        "embeddings": with_colliding_columns(create_df(vectors, EMBEDDING_SCHEMA)),
        "labels": with_colliding_columns(create_df(labels, "doc_id BIGINT, toxic INT")),
    }.items():
        df = df.withColumns(dict.fromkeys(output_columns, lit("mine"))).filter(
            lit(has_rows)
        )
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), has_rows


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_edge_case_and_empty_tables(spark, tables, query):
    data_dir, has_rows = tables
    rows = query(spark, data_dir).collect()
    vector_query_counts = {
        queries.embedding_duplicates: 4,
        queries.nearest_neighbours: 1,
    }
    assert len(rows) == has_rows * vector_query_counts.get(
        query, len(EDGE_CASE_TEXTS) + 3
    )
    assert not any("mine" in tuple(row) for row in rows)


def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(1_000).selectExpr("id * 7919 % 1000 AS value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_df = with_row_index(df, [desc("value")], "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(indexed_df.inputFiles()) > 1
    assert collect_sorted_tuples(indexed_df) == [
        (value, 999 - value) for value in range(1_000)
    ]


def test_operators_handle_invalid_utf8():
    # The invalid bytes are synthetic.
    malformed_text = expr("string(concat(binary(text), X'FF20C3', binary(text)))")
    docs = documents([(1, "two words", "aa")]).withColumn("text", malformed_text)
    labels = create_df([(1, 1)], "doc_id BIGINT, toxic INT")
    language_model = likelihood.fit_language_model(
        docs, build_subword_model({b"a": 1}, 1)
    )
    for result in (
        language_id.identify_languages(docs, language_id.fit_language_classifier(docs)),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels)),
        likelihood.score_documents(docs, language_model),
        minhash_dedup.find_near_duplicates(docs),
        secret_scan.find_secrets(docs),
        queries.build_training_pieces(docs),
    ):
        assert len(result.drop("text").collect()) == 1
