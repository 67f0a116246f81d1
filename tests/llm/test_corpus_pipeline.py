"""Tests for the five pipeline stages on injected duplicates, edge-case rows and empty input."""

import random
from collections import Counter

import pytest
from corpus_support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_random_text,
    load_sample_rows,
)
from pyspark.sql.functions import concat, lit, raise_error
from support import get_data_dir, collect_sorted_tuples

import corpus_pipeline
from cabtrail.scratch import stage


def test_every_stage_takes_effect_and_preserves_clean_documents(spark):
    # Both languages are synthetic.
    rng = random.Random(16)
    alphabets = {"aa": "aeiklmnst", "bb": "oubdgrvwz"}
    languages = enumerate([*alphabets] * 20)
    clean_rows = [
        (i, generate_random_text(rng, 80, alphabets[lang]), lang, lang)
        for i, lang in languages
    ]
    unique_text = generate_random_text(rng, 30, alphabets["aa"])
    long_text = generate_random_text(rng, 5_000, alphabets["aa"])
    clean_rows += [
        (40, long_text, None, None),
        (None, generate_random_text(rng, 30, alphabets["bb"]), "bb", "bb"),
    ]
    duplicate_rows = [
        (50, clean_rows[0][1]),
        (51, f"{clean_rows[2][1]} mist"),
        (52, f"{unique_text}\n{clean_rows[4][1]}"),
    ]
    docs = documents(
        [
            *clean_rows,
            clean_rows[6],
            *duplicate_rows,
            *enumerate(EDGE_CASE_TEXTS[:-1], 60),
        ]
    )
    extra_columns = ["score", "lang_pred", "removed_runs", "copy", "odd.name"]
    docs = docs.withColumns({name: lit("mine") for name in extra_columns})

    outputs = [docs]
    for _, apply_stage in corpus_pipeline.STAGES:
        outputs.append(stage(apply_stage(spark, outputs[-1], "")))
    _, filtered_df, line_deduped_df, near_deduped_df, mixed_df, packed_df = outputs

    def count_ids(df) -> Counter:
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    clean_ids = Counter(row[0] for row in clean_rows)
    assert count_ids(filtered_df) == clean_ids + Counter([6, 50, 51, 52])
    assert count_ids(line_deduped_df) == clean_ids + Counter([6, 51, 52])
    expected = [
        (row[0], row[1], len(row[1])) for row in [*clean_rows, (52, unique_text)]
    ]
    assert Counter(
        collect_sorted_tuples(near_deduped_df, "doc_id", "text", "n_chars")
    ) == Counter(expected)
    assert (
        set(count_ids(mixed_df).values()) <= {1, 2}
        and count_ids(mixed_df).total() > count_ids(near_deduped_df).total()
    )
    assert count_ids(packed_df.filter("piece = 0")) == count_ids(mixed_df)
    assert packed_df.filter(
        "offset + length > 4096 OR length(ids) != 4 * length"
    ).isEmpty()
    assert all(df.dtypes == docs.dtypes for df in outputs[:-1])
    assert_colliding_columns_preserved(mixed_df)
    assert set(
        collect_sorted_tuples(mixed_df, *[f"`{name}`" for name in extra_columns])
    ) == {("mine",) * len(extra_columns)}


def test_every_stage_handles_empty_input(spark):
    for _, apply_stage in corpus_pipeline.STAGES:
        assert apply_stage(spark, documents([]), "").collect() == []


def test_rerun_executes_only_missing_or_stale_stages(
    spark, tmp_path, monkeypatch, capsys
):
    calls, failing_stages = [], {"b"}

    def make_append_stage(letter: str):
        def apply_stage(spark, docs, data_dir):
            calls.append(letter)
            suffix = (
                raise_error("interrupted") if letter in failing_stages else lit(letter)
            )
            return docs.withColumn("text", concat("text", suffix))

        return letter, apply_stage

    def run_and_collect_texts() -> list[tuple]:
        corpus_pipeline.main(
            ["--data", str(tmp_path), "--output", f"{tmp_path}/stages"]
        )
        return collect_sorted_tuples(
            spark.read.parquet(capsys.readouterr().out.strip()), "text"
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_append_stage, "abc")])
    documents([(1, ">")]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="interrupted"):
        run_and_collect_texts()
    failing_stages.clear()
    assert run_and_collect_texts() == run_and_collect_texts() == [
        (">abc",)
    ] and calls == [*"abbc"]
    [success_marker] = tmp_path.glob("stages/b/*/_SUCCESS")
    success_marker.unlink()
    assert run_and_collect_texts() == [(">abc",)] and calls == [*"abbcbc"]


def test_packs_sample_data_into_nearly_full_sequences(spark):
    packed_df = corpus_pipeline.run(spark, get_data_dir("sf0.001"))
    agg_exprs = ["count(DISTINCT doc_id)", "sum(length) / count(DISTINCT sequence_id)"]
    [(n_documents, mean_sequence_length)] = collect_sorted_tuples(packed_df, *agg_exprs)
    assert 0.7 < n_documents / len(load_sample_rows("sf0.001", "documents")) < 1
    assert mean_sequence_length > 0.97 * 4096
