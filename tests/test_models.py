"""Tests for sentiment models, segmenters and topic discovery. All texts and labels built here are synthetic."""

import json
import math
import os
import random
import re
import sys
from collections import Counter
from datetime import datetime
from statistics import mean
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer, models

from boardmood.operators import lexicons
from boardmood.operators import topics as themes
from boardmood.operators.segmentation import Dictionary, with_external_tokens
from boardmood.operators.sentiment import PythonModel, with_sentiment
from boardmood.operators.topics import NO_TOPIC
from boardmood.plans.training import (
    train_distilled_model,
    learn_words,
    train_on_hand_labels,
)
from boardmood.queries import analysis, analysis_sql, inputs, terms, text, text_sql
from boardmood.schemas import ARTICLE_KEY
from boardmood.sources.models import create_jieba_loader, load_model, load_segmenter
from boardmood.sources.tables import read_table
from tests import brute_force as plain
from tests.odd_tables import DAY, stored, write_tables
from tests.onnx_stand_in import write_stub_model
from tests.support import (
    assert_same_rows,
    create_counting_model,
    get_query_plan,
    rows_of,
    session_settings,
    run_duckdb_query,
    read_table_rows,
)


def compute_reference_segmentations(data_dir):
    frequencies = {
        row["word"]: row["freq"]
        for row in run_duckdb_query(data_dir, text_sql.DICTIONARY)
    }
    total = sum(count or 1 for count in frequencies.values()) or 1
    rows = run_duckdb_query(data_dir, text_sql.CLEAN_ARTICLES)
    for row in rows:
        row["tokens"], row["log_prob"] = plain.segment_max_probability(
            row.pop("clean_content"), frequencies, total
        )
    return rows


def test_segment_by_word_frequency_matches_brute_force(spark, data_dir):
    assert_same_rows(
        text.segment_by_word_frequency(spark, data_dir),
        compute_reference_segmentations(data_dir),
    )


def test_lexicons_too_large_to_broadcast_give_same_results(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(lexicons, "MAX_BROADCAST_WORDS", 2)
    tokenized_df = text.tokenize_articles(spark, data_dir)
    scored_df = analysis.score_sentiment(spark, data_dir)
    if read_table_rows(data_dir, "dictionary_lines"):
        assert "Join" in get_query_plan(tokenized_df) and "Join" in get_query_plan(
            scored_df
        )
    assert_same_rows(tokenized_df, run_duckdb_query(data_dir, text_sql.ARTICLE_TOKENS))
    assert_same_rows(
        scored_df, run_duckdb_query(data_dir, analysis_sql.ARTICLE_SENTIMENT)
    )
    assert_same_rows(
        text.segment_by_word_frequency(spark, data_dir),
        compute_reference_segmentations(data_dir),
    )


def test_held_out_dictionary_words_are_recovered(spark, sample_dir, tmp_path):
    def count_tokens(query, data_dir):
        return Counter(
            token for row in query(spark, data_dir).collect() for token in row.tokens
        )

    baseline_counts = count_tokens(text.segment_by_word_frequency, sample_dir)
    common_words = sorted(
        word
        for word, n in baseline_counts.items()
        if n >= 5 and len(word) <= 4 and plain.HAN_RUN.fullmatch(word)
    )
    held_out = set(random.Random(0).sample(common_words, 100))
    lines = [
        row
        for row in read_table_rows(sample_dir, "dictionary_lines")
        if not held_out & set(row["line_text"].split())
    ]
    data_dir = write_tables(
        tmp_path,
        daily_articles=read_table_rows(sample_dir, "daily_articles"),
        dictionary_lines=lines,
    )
    actual_counts = count_tokens(text.segment_unknown_words, data_dir)
    assert sum(
        min(actual_counts[word], baseline_counts[word]) for word in held_out
    ) >= 0.9 * sum(baseline_counts[word] for word in held_out)
    assert (actual_counts & baseline_counts).total() >= 0.95 * actual_counts.total()


def test_segment_unknown_words_handles_edge_cases(spark, odd_dir, empty_dir):
    tokens = {
        row.article_id: row.tokens
        for row in text.segment_unknown_words(spark, odd_dir).collect()
    }
    assert tokens["body 0"] == tokens["body 2"] == []
    assert tokens["body 7"] == ["研究", "生命", "起源", "神秘語", "神秘語"]
    assert text.segment_unknown_words(spark, empty_dir).collect() == []


def test_long_and_single_occurrence_unknown_words_are_kept_regardless_of_batch(
    spark, tmp_path
):
    bodies = ["多頭甲乙丙丁戊空頭"] * 20 + ["多頭己庚辛空頭", "壬甲乙丙丁戊甲乙丙丁戊"]
    articles = [
        stored(f"{index:02}", content=body) for index, body in enumerate(bodies)
    ]
    lines = [
        {"line_no": line_no, "line_text": f"{word} 50"}
        for line_no, word in enumerate(["多頭", "空頭"])
    ]
    data_dir = write_tables(tmp_path, daily_articles=articles, dictionary_lines=lines)
    expected = [["多頭", "甲乙丙丁戊", "空頭"]] * 20 + [
        ["多頭", "己庚辛", "空頭"],
        ["甲乙丙丁戊"] * 2,
    ]
    assert [
        row.tokens
        for row in sorted(text.segment_unknown_words(spark, data_dir).collect())
    ] == expected

    dictionary = inputs.dictionary(spark, data_dir)
    learn_words(
        read_table(spark, data_dir, "daily_articles"),
        dictionary,
        str(tmp_path / "words"),
    )
    single_article_df = inputs.load_cleaned_articles(spark, data_dir).filter(
        "article_id = '21'"
    )
    assert (
        load_segmenter(spark, f"learned:{tmp_path}/words")(
            single_article_df, dictionary
        )
        .first()
        .tokens
        == expected[-1]
    )


def words_of_frequency_five(articles, dictionary):
    def load(entries, total):
        words = [word for word, freq in entries if freq == 5]
        return re.compile("|".join([*words, r"\s+", "."]), re.DOTALL).findall

    return with_external_tokens(articles, dictionary, load)


def test_custom_segmenter_supports_any_dictionary_size(spark, odd_dir, monkeypatch):
    rows = sorted(
        text.segment_unknown_words(spark, odd_dir, words_of_frequency_five).collect()
    )
    tokens = {row.article_id: row.tokens for row in rows}
    assert (tokens["body 0"], tokens["body 4"], tokens["body 7"]) == (
        [],
        ["少年股神"],
        ["研究生"],
    )
    monkeypatch.setattr(lexicons, "MAX_BROADCAST_WORDS", 0)
    assert (
        sorted(
            text.segment_unknown_words(
                spark, odd_dir, words_of_frequency_five
            ).collect()
        )
        == rows
    )

    texts_df = spark.createDataFrame(
        [(1, "甲乙丙丁戊己"), (2, "甲乙丙丁庚")], "line int, clean_content string"
    )
    dictionary = Dictionary(
        spark.createDataFrame([("甲乙丙丁戊", 5)], "word string, freq long"),
        key=["line"],
    )
    assert [
        row.tokens
        for row in sorted(words_of_frequency_five(texts_df, dictionary).collect())
    ] == [["甲乙丙丁戊"], []]


def load_likeliest_words(entries, total):
    frequencies = dict(entries)
    return lambda text: plain.segment_max_probability(text, frequencies, total)[0]


def load_optimist():
    return lambda texts: [("Positive", 1.0)] * len(texts)


def test_load_model_accepts_python_loader_spec(spark):
    texts_df = spark.createDataFrame([("甲",), ("",)], "clean_content string").coalesce(
        1
    )
    rows = with_sentiment(
        texts_df, load_model(spark, f"python:{__name__}:load_optimist", None)
    ).collect()
    assert rows == [("甲", "Positive", 1.0), ("", "NEUTRAL", 0.5)]


@pytest.mark.parametrize("broadcast_words", [100, 0])
def test_frequency_based_segmenter_gives_same_tokens_with_broadcast_and_join(
    spark, monkeypatch, broadcast_words
):
    # 甲乙 outscores 甲 + 乙 only if the total frequency exceeds 100, which requires counting a word absent from the text.
    monkeypatch.setattr(lexicons, "MAX_BROADCAST_WORDS", broadcast_words)
    entries = [
        ("甲", 10),
        ("乙", 10),
        ("甲乙", 1),
        ("丙丁", 1000),
        ("戊", None),
        ("己", 0),
    ]
    dictionary = Dictionary(
        spark.createDataFrame(entries, "word string, freq long"), key=["line"]
    )
    texts_df = spark.createDataFrame([(1, "甲乙")], "line int, clean_content string")
    segmenter = load_segmenter(spark, f"python:{__name__}:load_likeliest_words")
    assert (dictionary.total, segmenter(texts_df, dictionary).first().tokens) == (
        1023,
        ["甲乙"],
    )


class FakeJieba:
    """Minimal fake for the jieba adapter. As in jieba, adding a word changes the total and later suggested frequencies."""

    def initialize(self):
        self.total, self.words = 500, {}

    def suggest_freq(self, word):
        return self.total // 100

    def add_word(self, word, freq):
        self.words[word], self.total = freq, self.total + freq

    def cut(self, word):
        return self.words[word], self.total


def test_jieba_word_probability_is_independent_of_other_loaded_entries(monkeypatch):
    monkeypatch.setitem(sys.modules, "jieba", SimpleNamespace(Tokenizer=FakeJieba))
    all_entries, entry_subset = (
        [("丙丁", 1000), ("甲乙", None)][start:] for start in (0, 1)
    )
    assert (
        create_jieba_loader()(all_entries, 1001)("甲乙")
        == create_jieba_loader()(entry_subset, 1001)("甲乙")
        == (5, 1501)
    )


def test_onnx_model_returns_softmax_of_logits_regardless_of_batch(spark, tmp_path):
    # The only cue in the last body is past the model's 300-character input limit.
    bodies = ["多頭多頭", "空頭", None, "！", "x" * 300 + "空頭"]
    data_dir = write_tables(
        tmp_path,
        daily_articles=[stored(str(n), content=body) for n, body in enumerate(bodies)],
    )
    model = write_stub_model(
        tmp_path / "export", {"多頭": "positive", "空頭": "negative"}
    )
    rows = sorted(analysis.score_sentiment_pretrained(spark, data_dir, model).collect())
    assert [row.sentiment_label for row in rows] == [
        "Positive",
        "Negative",
        "NEUTRAL",
        "NEUTRAL",
        "Positive",
    ]
    margins = [2, 1, 0, 0, 0.001]
    assert [row.sentiment_score for row in rows] == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )


def test_model_in_data_dir_labels_all_articles_and_mostly_agrees_with_cue_model(
    spark, data_dir, tmp_path
):
    cue_predictions = {
        tuple(row.values())[:2]: row
        for row in run_duckdb_query(data_dir, analysis_sql.ARTICLE_SENTIMENT)
    }
    cue_effects = {
        row["cue"]: row["effect"]
        for row in read_table_rows(data_dir, "sentiment_cues")
        if row["cue"]
    }
    data_dir_with_model = write_tables(
        tmp_path, daily_articles=read_table_rows(data_dir, "daily_articles")
    )
    write_stub_model(tmp_path / analysis.MODEL_FOLDER, cue_effects)
    rows = analysis.score_sentiment_pretrained(spark, data_dir_with_model).collect()
    assert sorted(row[:2] for row in rows) == sorted(cue_predictions)
    label_pairs = [
        (row.sentiment_label, cue_predictions[row[:2]]["sentiment_label"])
        for row in rows
    ]
    for fallback in "NEUTRAL", "ERROR":
        assert all(
            (label == fallback) == (expected == fallback)
            for label, expected in label_pairs
        )
    assert sum(label == expected for label, expected in label_pairs) >= 0.9 * len(rows)


def test_missing_pretrained_model_falls_back_to_cues_unless_path_is_explicit(
    spark, odd_dir, tmp_path, caplog
):
    scored_df = analysis.score_sentiment_pretrained(spark, odd_dir)
    assert_same_rows(
        scored_df, run_duckdb_query(odd_dir, analysis_sql.ARTICLE_SENTIMENT)
    )
    assert "no pretrained model" in caplog.text
    with pytest.raises(Exception, match="nowhere"):
        analysis.score_sentiment_pretrained(spark, odd_dir, f"{tmp_path}/nowhere")


# Synthetic ONNX graph: logits = Flatten(Gather([[0, 1], [1, 0]], input_ids)). A third token ID is out of range and fails.
TWO_WORD_ONNX_MODEL = (
    b"\x08\x08:\x85\x01"
    b'\n \n\x05table\n\tinput_ids\x12\x04rows"\x06Gather'
    b'\n\x17\n\x04rows\x12\x06logits"\x07Flatten\x12\x04test'
    b"*\x1f\x08\x02\x08\x02\x10\x01B\x05tableJ\x10\0\0\0\0\0\0\x80?\0\0\x80?\0\0\0\0"
    b"Z\x11\n\tinput_ids\x12\x04\n\x02\x08\x07b\x0e\n\x06logits\x12\x04\n\x02\x08\x01B\x02\x10\r"
)


def test_onnx_inference_failure_is_isolated_to_failing_text(spark, tmp_path):
    (tmp_path / "model.onnx").write_bytes(TWO_WORD_ONNX_MODEL)
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {0: "Negative", 1: "Positive"}})
    )
    Tokenizer(models.WordLevel({"up": 0, "down": 1, "other": 2}, "other")).save(
        str(tmp_path / "tokenizer.json")
    )
    texts_df = spark.createDataFrame(
        [(word,) for word in ("up", "other", "down", "")], "clean_content string"
    ).coalesce(1)
    rows = with_sentiment(
        texts_df, load_model(spark, f"onnx:{tmp_path}", None)
    ).collect()
    assert [row.sentiment_label for row in rows] == [
        "Positive",
        "ERROR",
        "Negative",
        "NEUTRAL",
    ]
    assert [row.sentiment_score for row in rows] == pytest.approx(
        [0.731, 0, 0.731, 0.5], abs=0.001
    )


def test_model_is_loaded_once_per_worker(spark):
    def load():
        instance_id = f"{os.getpid()} {random.SystemRandom().random()}"
        return lambda texts: [(instance_id, 1.0)] * len(texts)

    texts_df = spark.range(200, numPartitions=200).selectExpr("'text' AS clean_content")
    instance_ids = {
        row.sentiment_label
        for row in with_sentiment(texts_df, PythonModel(load)).collect()
    }
    assert (
        len(instance_ids)
        == len({instance_id.split()[0] for instance_id in instance_ids})
        < 200
    )


def test_custom_model_scores_each_text_once_and_skips_empty_texts(spark, odd_dir):
    model, scored_count = create_counting_model(spark)
    expected = run_duckdb_query(odd_dir, text_sql.CLEAN_ARTICLES)
    for row in expected:
        length = float(min(300, len(row.pop("clean_content"))))
        row["sentiment_label"], row["sentiment_score"] = (
            ("Positive", length) if length else ("NEUTRAL", 0.5)
        )
    assert_same_rows(
        analysis.score_sentiment(spark, odd_dir, model).filter(
            "sentiment_label <> 'x'"
        ),
        expected,
    )
    assert scored_count.value == sum(
        row["sentiment_label"] == "Positive" for row in expected
    )


@pytest.mark.parametrize("kind", ["cues", "learned", "onnx", "transformers", "unknown"])
def test_missing_model_fails_job(spark, odd_dir, tmp_path, kind):
    with pytest.raises(Exception, match="nowhere|transformers"):
        model = load_model(
            spark, f"{kind}:{tmp_path}/nowhere", inputs.dictionary(spark, odd_dir)
        )
        analysis.score_sentiment(spark, odd_dir, model).collect()


def compute_balanced_accuracy(label_pairs):
    return mean(
        mean(
            predicted == label
            for true_label, predicted in label_pairs
            if true_label == label
        )
        for label in ("Positive", "Negative")
    )


@pytest.mark.parametrize(
    ("folder", "least"), [("sample_dir", 0.65), ("large_dir", 0.77)]
)
def test_trained_classifier_on_held_out_days(spark, request, tmp_path, folder, least):
    data_dir = request.getfixturevalue(folder)
    articles_df = read_table(spark, data_dir, "daily_articles")
    labels_df = read_table(spark, data_dir, "article_labels")
    dictionary = inputs.dictionary(spark, data_dir)
    report = train_on_hand_labels(
        articles_df, labels_df, dictionary, DAY, str(tmp_path / "model")
    )
    rows = report.predictions.collect()
    true_labels = {
        (row.table_day, row.article_id): row.hand_label
        for row in sorted(labels_df.collect())
    }
    label_pairs = [
        (true_labels.get(row[:2]), row.sentiment_label)
        for row in rows
        if row.sentiment_label != "NEUTRAL"
    ]
    assert (
        least
        <= compute_balanced_accuracy(label_pairs)
        == pytest.approx(mean(report.recall.values()))
    )
    held_out_df = articles_df.filter(articles_df.table_day >= DAY).select(ARTICLE_KEY)
    assert sorted(row[:2] for row in rows) == sorted(held_out_df.collect())
    assert all(0.5 <= row.sentiment_score <= 1 for row in rows)

    train_labels_df = labels_df.filter(labels_df.table_day < DAY)
    train_only_report = train_on_hand_labels(
        articles_df.repartition(5),
        train_labels_df,
        dictionary,
        DAY,
        str(tmp_path / "blind"),
    )
    assert sorted(train_only_report.predictions.collect()) == sorted(rows)
    rescored_df = analysis.score_sentiment(
        spark, data_dir, load_model(spark, f"learned:{tmp_path}/model", dictionary)
    )
    assert sorted(rescored_df.filter(rescored_df.table_day >= DAY).collect()) == sorted(
        rows
    )


@pytest.mark.parametrize(
    ("folder", "least"), [("sample_dir", 0.70), ("large_dir", 0.77)]
)
def test_distilled_model_on_held_out_rows(spark, request, tmp_path, folder, least):
    data_dir = request.getfixturevalue(folder)
    split_time = datetime(2026, 6, 1)
    rows = analysis.learn_snapshot_labels(spark, data_dir).collect()
    held_out_rows = [
        row
        for row in read_table_rows(data_dir, "report_snapshot")
        if (row["created_at"] or datetime.min) >= split_time
    ]
    true_labels = {row["row_id"]: row["sentiment_label"] for row in held_out_rows}
    assert sorted(row.row_id for row in rows) == sorted(true_labels)
    assert (
        compute_balanced_accuracy(
            [(true_labels[row.row_id], row.predicted_label) for row in rows]
        )
        >= least
    )
    assert all(
        (row.predicted_label == "Positive") == (row.positive_probability >= 0.5)
        for row in rows
    )

    masked_label = when(~col("row_id").isin(list(true_labels)), col("sentiment_label"))
    masked_df = (
        inputs.load_tokenized_snapshot(spark, data_dir)
        .withColumn("sentiment_label", masked_label)
        .repartition(3)
    )
    assert sorted(
        train_distilled_model(
            masked_df, split_time, str(tmp_path)
        ).predictions.collect()
    ) == sorted(rows)


@pytest.mark.parametrize("classes", [[], ["Positive"], ["Positive", "Negative"]])
def test_training_handles_tiny_datasets(spark, tmp_path, classes):
    text_by_label = {"Positive": "up up up", "Negative": "down down down"}
    train_time = datetime(2026, 5, 1)
    held_out_bodies = ["up", "down", "other", "！", None]
    data_dir = write_tables(
        tmp_path,
        daily_articles=[
            stored(label, train_time.date(), content=text_by_label[label])
            for label in classes
        ]
        + [
            stored(str(index), content=body)
            for index, body in enumerate(held_out_bodies)
        ],
        article_labels=[
            {
                "label_id": label_id,
                "article_id": label,
                "table_day": train_time.date(),
                "hand_label": label,
            }
            for label_id, label in enumerate(classes)
        ],
        report_snapshot=[
            {
                "created_at": train_time,
                "tokens": text_by_label[label],
                "sentiment_label": label,
            }
            for label in classes
        ]
        + [
            {"row_id": n, "created_at": datetime(2026, 6, 1), "tokens": body}
            for n, body in enumerate(held_out_bodies)
        ],
    )
    predictions = [
        row[2:]
        for row in sorted(
            analysis.train_sentiment_classifier(spark, data_dir).collect()
        )
    ]
    distilled_predictions = sorted(
        analysis.learn_snapshot_labels(spark, data_dir).collect()
    )
    up_prob, down_prob, *other_probs = [
        row.positive_probability for row in distilled_predictions
    ]
    assert other_probs == [0.5] * 3 and predictions[3:] == [("NEUTRAL", 0.5)] * 2
    if len(classes) == 2:
        assert up_prob > 0.5 > down_prob and [
            label for label, _ in predictions[:3]
        ] == ["Positive", "Negative", "Positive"]
    else:
        assert up_prob == 0.5 == down_prob and predictions[:3] == [("NEUTRAL", 0.5)] * 3


def test_discover_topics_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(2)
    topic_sizes = {"chip": 500, "ship": 200, "bank": 100, "gold": 60}

    def generate_post(topic):
        topic_terms = [f"{topic}{rng.randrange(25)}" for _ in range(8)]
        background_terms = [
            f"word{rng.randrange(60)}" for _ in range(rng.randrange(5, 30))
        ]
        label = "Negative" if topic == "ship" else "Positive"
        return {
            "tokens": str([*topic_terms, *background_terms, "the", "2330"]),
            "sentiment_label": label,
        }

    posts = [
        generate_post(topic) for topic, size in topic_sizes.items() for _ in range(size)
    ]
    posts += [{"tokens": tokens} for tokens in (None, "[]", "['the', '42']")]
    data_dir = write_tables(
        tmp_path,
        report_snapshot=posts,
        stopword_lines=[{"line_no": 1, "line_text": "the"}],
    )
    unassigned, *topics = sorted(
        terms.discover_topics(spark, data_dir, count=4).collect()
    )
    assert unassigned == (NO_TOPIC, [], 3, 0, 0, 0.0)
    assert all(len({term[:4] for term in row.leading_terms}) == 1 for row in topics)
    assert {
        row.leading_terms[0][:4]: row.n_articles for row in topics
    } == pytest.approx(topic_sizes, rel=0.05)
    assert [row.leading_terms[0][:4] for row in topics if row.net_sentiment < 0] == [
        "ship"
    ]


def test_discover_topics_recovers_rare_term_topic_in_large_vocabulary(spark, tmp_path):
    rng = random.Random(3)
    vocab_sizes = {"chip": 2000, "ship": 2000, "bank": 2000, "gold": 6000}
    posts = [
        {"tokens": str([f"{topic}{rng.randrange(size)}" for _ in range(20)])}
        for topic, size in vocab_sizes.items()
        for _ in range(1500)
    ]
    topics = terms.discover_topics(
        spark, write_tables(tmp_path, report_snapshot=posts), count=4
    ).collect()
    assert all(len({term[:4] for term in row.leading_terms}) == 1 for row in topics)
    topic_sizes = {row.leading_terms[0][:4]: row.n_articles for row in topics}
    assert topic_sizes == pytest.approx(dict.fromkeys(vocab_sizes, 1500), rel=0.02)


def test_discover_topics_avoids_shuffling_article_vectors_and_is_independent_of_block_size(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    topic_sizes = {"chip": 90, "ship": 60}
    posts = [
        {
            "tokens": str(
                [
                    f"{prefix}{rng.randrange(30)}"
                    for prefix in [topic] * 8 + ["word"] * 4
                ]
            )
        }
        for topic, size in topic_sizes.items()
        for _ in range(size)
    ]
    data_dir = write_tables(tmp_path, report_snapshot=posts)
    plans = []
    original_materialize = themes.materialize
    single_block_rows = rows_of(terms.discover_topics(spark, data_dir, count=2))
    monkeypatch.setattr(themes, "MENTIONS_PER_BLOCK", 400, raising=False)
    monkeypatch.setattr(
        themes,
        "materialize",
        lambda *args: plans.append(get_query_plan(args[0]))
        or original_materialize(*args),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            terms.discover_topics(spark, data_dir, count=2), single_block_rows
        )
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange.*\n(Input.*)", "\n".join(plans), re.MULTILINE
    )
    assert exchange_inputs and not [
        line
        for line in exchange_inputs
        if "article#" in line and re.search("(vector|sum)#", line)
    ]


def test_every_article_has_one_topic(spark, data_dir):
    topics = rows_of(terms.discover_topics(spark, data_dir))
    assert sum(row["n_articles"] for row in topics) == len(
        read_table_rows(data_dir, "report_snapshot")
    )
    assert len({row["topic"] for row in topics}) == len(topics) <= 9
