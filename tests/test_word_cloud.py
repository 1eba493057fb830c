"""Tests for term normalization, collocations and word cloud terms on synthetic tokens with many colliding variants."""

import math
import random

import pytest

from boardmood.queries import terms, terms_sql
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, run_duckdb_query


def write_snapshot_tables(output_dir, token_lists, stop_words=()):
    return write_tables(
        output_dir,
        report_snapshot=[
            {"row_id": row_id, "tokens": str(tokens)}
            for row_id, tokens in enumerate(token_lists)
        ],
        stopword_lines=[
            {"line_no": line_no, "line_text": word}
            for line_no, word in enumerate(stop_words)
        ],
    )


def test_plural_is_normalized_only_when_singular_exists(spark, tmp_path):
    data_dir = write_snapshot_tables(
        tmp_path,
        [["chip", "Chips", "Chips", "news", "NEWS", "bos", "boss", "Ab", "aB"]],
    )
    assert sorted(terms.fold_term_variants(spark, data_dir).collect()) == [
        ("ab", "Ab", 2),
        ("bos", "bos", 1),
        ("boss", "boss", 1),
        ("chip", "Chip", 3),
        ("news", "NEWS", 2),
    ]


def test_collocation_count_is_subtracted_from_both_words(spark, tmp_path):
    token_lists = (
        [["blue", "7", "chip"]] * 10
        + [["chip"], ["blue", "the", "gold"]]
        + [["gold"]] * 77
    )
    data_dir = write_snapshot_tables(tmp_path, token_lists, ["THE"])
    contingency_cells = [(10, 11 * 11), (1, 11 * 89), (1, 89 * 11), (88, 89 * 89)]
    expected_score = 2 * sum(
        observed * math.log(observed * 100 / marginal_product)
        for observed, marginal_product in contingency_cells
    )
    assert terms.term_collocations(spark, data_dir).collect() == [
        ("blue chip", 10, pytest.approx(expected_score))
    ]
    term_counts = {
        row.term: row.n for row in terms.word_cloud_terms(spark, data_dir).collect()
    }
    assert term_counts == {"gold": 78, "blue chip": 10, "blue": 1, "chip": 1}


def test_single_word_vocabulary_has_no_collocations(spark, tmp_path):
    assert terms.word_cloud_terms(
        spark, write_snapshot_tables(tmp_path, [["ha"] * 500])
    ).collect() == [("ha", 1, 500, 1.0)]


@pytest.mark.parametrize("seed", range(3))
def test_random_variants_match_reference_sql(spark, tmp_path, seed):
    rng = random.Random(seed)
    stems = ["", "a", "ab", "é", "漲", "1", "x1", *(f"w{i}" for i in range(30))]
    next_stem = dict(zip(stems, rng.choices(stems, k=len(stems))))

    def generate_variant(stem):
        return (
            rng.choice([stem, stem, stem.upper()])
            + rng.choice(["", "", "s", "S", "ss"])
            or "s"
        )

    def generate_tokens():
        first_stems = rng.choices(stems, k=rng.randrange(6))
        return [
            generate_variant(stem)
            for first_stem in first_stems
            for stem in (first_stem, next_stem[first_stem])
        ]

    data_dir = write_snapshot_tables(
        tmp_path, [generate_tokens() for _ in range(400)], ["AB", "w1s", "w2"]
    )
    assert run_duckdb_query(data_dir, terms_sql.COLLOCATIONS)
    assert_same_rows(
        terms.fold_term_variants(spark, data_dir),
        run_duckdb_query(data_dir, terms_sql.NORMALIZED_TERMS),
    )
    assert_same_rows(
        terms.term_collocations(spark, data_dir),
        run_duckdb_query(data_dir, terms_sql.COLLOCATIONS),
    )
    assert_same_rows(
        terms.word_cloud_terms(spark, data_dir),
        run_duckdb_query(data_dir, terms_sql.WORD_CLOUD),
    )
