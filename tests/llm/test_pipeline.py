"""End-to-end pipeline test on a corpus that exercises every stage, plus per-stage edge case tests."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    edited,
    generate_words,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

LETTERS = "aeinrst"
SAMPLE_TEXT = generate_text(1000, 30, LETTERS)


def with_corpus_columns(docs):
    n_chars = length("text").cast("bigint")
    return docs.withColumns(
        {"lang": lit("aa"), "source": lit(None).cast("string"), "n_chars": n_chars}
    )


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(0, SAMPLE_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    clean_texts = {doc_id: generate_text(doc_id, 200, LETTERS) for doc_id in range(20)}
    passage = " ".join(clean_texts[2].split()[50:120])
    unique_text = generate_text(50, 150, LETTERS)
    foreign_text = " ".join(generate_words(1, 200, "жзклмн"))
    dirty_texts = {
        20: "1234 5678",
        21: clean_texts[0],
        22: " ".join(edited(clean_texts[1].split(), 2, 0)),
        23: f"{unique_text}\n{passage}",
        24: f"{clean_texts[3]}\n{clean_texts[4]}",
        25: f"{generate_text(51, 100, LETTERS)} {SAMPLE_TEXT}",
    }
    unlabelled_df = with_corpus_columns(
        documents(spark, [(26, foreign_text)])
    ).withColumn("lang", lit(None))
    labelled_df = with_corpus_columns(
        documents(spark, list((clean_texts | dirty_texts).items()))
    )
    labelled_df.union(unlabelled_df).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/result"])
    rows = spark.read.parquet(f"{folder}/result").collect()
    assert {row.doc_id: row.text for row in rows} == clean_texts | {23: unique_text}
    assert all(
        row.round_trip and row.n_pieces > 0 and row.n_chars == len(row.text)
        for row in rows
    )


def test_language_filtering_is_independent_of_doc_id(spark, folder):
    texts = [generate_text(seed, 200, LETTERS) for seed in range(10)] + [
        generate_text(0, 200, "bcdfghjk")
    ] * 10
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, with_corpus_columns(documents(spark, texts)), folder
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(10))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_table(spark, folder, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "no id")] * 2,
        *[(50, "the same row")] * 2,
    ]
    rows.append((52, generate_text(0, 300_000, LETTERS)))
    docs = with_conflicting_columns(with_corpus_columns(documents(spark, rows)))
    result_df = stage(spark, docs, folder)
    assert get_physical_plan(result_df).count("ArrowEvalPython") <= 1
    result_rows = result_df.collect()
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert result_df.columns == docs.columns or stage is corpus_pipeline.STAGES[-1][1]
    assert_conflicting_columns_preserved(result_rows)
    actual = [row[:2] for row in result_rows]
    if name == "language_id":
        assert rows[-1] in actual and all(
            any(map(str.isalpha, text)) for _, text in actual
        )
    else:
        assert set(actual) == set(rows) and len(actual) == len(rows) - (
            name == "near_dedup"
        )
    assert stage(spark, docs.limit(0), folder).collect() == []
