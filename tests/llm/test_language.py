"""Tests for language identification on held-out documents and for Bloom filter scoring."""

import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from boardmood.llm import language, queries
from boardmood.llm.language import (
    NUM_SLOTS,
    LanguageFilters,
    fit_language_filters,
    filter_by_language,
    with_language,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

# Ten synthetic languages with disjoint alphabets. The fixture adds "twin", a duplicate of the first, to test ties.
ALPHABETS = {
    f"l{n}": letters
    for n, letters in enumerate("abc def ghi jkl mno pqr stu αβγ абв 山水火".split())
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, generate_text(seed, 200, letters))
        for lang, letters in ALPHABETS.items()
        for seed in range(5)
    ]
    rows += [("twin", text) for lang, text in rows if lang == "l0"]
    rows += [
        (None, generate_text(1, 500, "xyz")),
        ("l1", None),
        ("digits", "123"),
        ("l1", generate_text(9, 20, ALPHABETS["l2"])),
    ]
    return fit_language_filters(
        with_conflicting_columns(
            spark.createDataFrame(rows, "lang string, text string")
        )
    )


def test_identifies_held_out_sample_documents(spark, sample_dir, sample_docs):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_languages(spark, sample_dir).collect()
    }
    held_out = [
        doc for doc in sample_docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert len(rows_by_id) == len(sample_docs) and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )
    assert {row.doc_id for row in rows_by_id.values() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [rows_by_id[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        >= 0.99
    )


def test_handles_more_than_eight_languages_ties_and_quoted_foreign_text(filters):
    assert sorted(filters.languages) == [*ALPHABETS, "twin"]
    predictions = filters.identify(
        pa.array(
            [generate_text(77, 30, letters).upper() for letters in ALPHABETS.values()]
        )
    )
    assert (
        list(predictions["lang_pred"]) == list(ALPHABETS)
        and predictions["score"].min() > 0.95
    )


def extract_exact_ngrams(text: str) -> list[str]:
    padded = [f" {word}  " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return [
        word[start : start + size]
        for word in padded
        for start in range(len(word) - 3)
        for size in (2, 3, 4)
    ]


def test_scores_match_exact_ngram_sets(spark, sample_docs):
    train_docs = sample_docs[:150]
    test_docs = sample_docs[150:250]
    counts = defaultdict(Counter)
    for doc in train_docs:
        counts[doc["lang"]].update(extract_exact_ngrams(doc["text"]))
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}
    ngram_sets = defaultdict(set)
    for ngram in set().union(*counts.values()):
        rates = {
            lang: lang_counts[ngram] / totals[lang]
            for lang, lang_counts in counts.items()
        }
        for lang in (
            candidate
            for candidate in rates
            if rates[candidate] >= 0.2 * max(rates.values())
        ):
            ngram_sets[lang].add(ngram)
    rows = [(doc["lang"], doc["text"]) for doc in train_docs]
    model = fit_language_filters(
        spark.createDataFrame(rows, "lang string, text string")
    )
    predictions = model.identify(pa.array([doc["text"] for doc in test_docs]))
    for doc, lang, score in zip(
        test_docs, predictions["lang_pred"], predictions["score"]
    ):
        ngrams = extract_exact_ngrams(doc["text"])
        hit_rate, best_lang = max(
            (np.mean([ngram in known for ngram in ngrams]), candidate)
            for candidate, known in ngram_sets.items()
        )
        assert (lang, score) == (best_lang, pytest.approx(hit_rate, abs=0.005))


def test_filters_are_sized_per_plane_and_table_fallback_matches_broadcast(
    spark, monkeypatch
):
    alphabets = {f"x{n}": chr(0x4E00 + 2 * n) + chr(0x4E01 + 2 * n) for n in range(513)}
    rows = [
        (lang, generate_text(0, 20, letters)) for lang, letters in alphabets.items()
    ] + [("large", generate_text(0, 20_000))]
    labelled_df = spark.createDataFrame(rows, "lang string, text string")
    texts = (
        [generate_text(1, 5, letters) for letters in alphabets.values()]
        + [generate_text(1, 50), "жж"]
        + 2 * EDGE_CASE_TEXTS
    )
    docs = with_conflicting_columns(documents(spark, texts))
    broadcast_filters = fit_language_filters(labelled_df)
    assert len(broadcast_filters.slots) < 2 * NUM_SLOTS
    expected = sorted(with_language(docs, broadcast_filters).collect())
    assert [row.lang_pred for row in expected[:514]] == [*alphabets, "large"]

    monkeypatch.setattr(language, "MAX_BROADCAST_BYTES", NUM_SLOTS)
    table_filters = fit_language_filters(labelled_df)
    assert (
        table_filters.slots is None
        and sorted(with_language(docs, table_filters).collect()) == expected
    )


def test_corroborated_filters_drop_outliers_and_keep_large_alphabet_documents(spark):
    han_letters = "".join(map(chr, range(0x4E00, 0x4E00 + 300)))
    typical_rows = [("abc", generate_text(n, 500, "abc")) for n in range(20)] + [
        ("han", generate_text(n, 300, han_letters)) for n in range(20)
    ]
    docs = spark.createDataFrame(
        typical_rows + [("abc", generate_text(1, 100))] * 3, "lang string, text string"
    )
    assert sorted(
        filter_by_language(
            docs, fit_language_filters(docs, corroborated=True)
        ).collect()
    ) == sorted(typical_rows)


def test_scores_long_text_without_truncation(filters):
    text = (
        generate_text(1, 20_000, ALPHABETS["l3"])
        + " "
        + generate_text(2, 60_000, ALPHABETS["l4"])
    )
    predictions = filters.identify(pa.array([text]))
    assert (predictions["lang_pred"][0], predictions["score"][0]) == (
        "l4",
        pytest.approx(0.75, abs=0.01),
    )


def test_keeps_documents_of_language_with_many_rare_ngrams(spark):
    # Synthetic words over 3,000 Han characters: about a million n-grams, nearly all of which occur once.
    letters = "".join(map(chr, range(0x4E00, 0x4E00 + 3000)))
    texts = [generate_text(seed, 1000, letters) for seed in range(60)]
    model = fit_language_filters(
        spark.createDataFrame(
            [("han", text) for text in texts], "lang string, text string"
        )
    )
    unseen_text = " ".join(text.split()[7] for text in texts)
    foreign_text = generate_text(1, 1000)
    filtered_df = filter_by_language(
        documents(spark, [*texts, unseen_text, foreign_text]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == list(range(61))
    assert (
        model.identify(pa.array(texts))["score"].min() == 1
        and model.false_positive_rates.max() < 0.04
    )


def test_false_positives_do_not_inflate_score_of_saturated_filter():
    saturated = LanguageFilters.of(
        ["any"],
        (np.random.default_rng(0).random((1, NUM_SLOTS)) < 0.8).astype(np.uint8),
    )
    assert saturated.false_positive_rates == pytest.approx([0.8**3], abs=0.01)
    assert (
        saturated.identify(pa.array([generate_text(1, 5000, string.ascii_lowercase)]))[
            "score"
        ][0]
        < 0.05
    )


def test_identifies_edge_case_rows_without_shuffle(spark, filters):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(None, text) for text in [*EDGE_CASE_TEXTS * 2, "def fed " * 500_000]],
        )
    )
    result_df = with_language(docs, filters)
    rows = result_df.collect()
    assert len(rows) == 2 * len(
        EDGE_CASE_TEXTS
    ) + 1 and "Exchange" not in get_physical_plan(result_df)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in filters.languages
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert_conflicting_columns_preserved(rows, "score")


def test_filtering_rejects_unknown_mixed_and_unwanted_languages(spark, filters):
    texts = [
        generate_text(3, 40, letters)
        for letters in (ALPHABETS["l1"], ALPHABETS["l2"], "xyz")
    ]
    texts += [
        " ".join(generate_text(3, 40, letters) for letters in ALPHABETS.values()),
        None,
        "12",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    assert filter_by_language(docs, filters).collect() == docs.collect()[:2]
    assert [
        row.doc_id for row in filter_by_language(docs, filters, ["l2"]).collect()
    ] == [1]


def test_empty_training_table_predicts_undetermined_language(spark):
    empty_filters = fit_language_filters(
        spark.createDataFrame([], "lang string, text string")
    )
    assert with_language(documents(spark, ["words"]), empty_filters).collect() == [
        (0, "words", "und", 0.0)
    ]
    assert with_language(documents(spark, []), empty_filters).collect() == []
