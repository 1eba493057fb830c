"""Tests for column functions on hand-picked and random values. All text is synthetic."""

import random
import re
import sys
from datetime import date, datetime

import pytest
from pyspark.sql.functions import regexp_replace

from boardmood.functions import dates, filters, measures, posts, text, tokens, urls
from boardmood.operators.cleaning import with_clean_content
from boardmood.queries import text as text_queries
from boardmood.queries import text_sql
from tests.odd_tables import stored, write_tables
from tests.support import assert_same_rows, evaluate_column_function, run_duckdb_query

IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"


def check(spark, column_fn, cases: dict, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, column_fn, list(cases), data_type),
            )
        )
        == cases
    )


def clean_bodies(spark, bodies) -> dict:
    return dict(
        with_clean_content(
            spark.createDataFrame([(body,) for body in bodies], "content string")
        ).collect()
    )


def test_cleaning_cases(spark):
    cases = {
        None: "",
        "": "",
        "body\n--\nsig": "body",
        "body\n--": "body",
        "--\nsig": "sig",
        "\n--\nsig": "",
        "a\n--\nb\n--\nc": "a\n\nb",
        "a\n--\nb\n--": "a",
        "a\n---\nb": "a\n\nb",
        "a\n  -- bye\nb": "a",
        "a\n--\tbye\nb": "a\n\tbye\nb",
        "a\n-- bye": "a\n bye",
        "a\n--" + "\nx" * 13: "a",
        "a\n--" + "\nx" * 14: "a\n" + "\nx" * 14,
        "a ※ 編輯: u1\nb": "a \nb",
        "a\n> q\n>> r\nb": "a\nb",
        "a\n > q\n: r": "a\n  q\n r",
        "看https://e.example/x台積電 漲": "看 漲",
        f"www.e.example{IDEOGRAPHIC_SPACE}多頭": "多頭",
        "HTTP://E.X": "HTTPEX",
        "漲3.5%，café！": "漲35caf",
        f"多頭{IDEOGRAPHIC_SPACE}空頭": f"多頭{IDEOGRAPHIC_SPACE}空頭",
        "\x1b[1;31m紅\x1b[m": "131m紅m",
        "！？…": "",
        "> q\rz\nb": "b",
    }
    assert clean_bodies(spark, cases) == cases


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (text_queries.strip_signatures, text_sql.BODIES_AND_SIGNATURES),
        (text_queries.clean_article_text, text_sql.CLEAN_ARTICLES),
        (text_queries.cleaning_effect_by_day, text_sql.CLEANING_STATS),
    ],
    ids=["signatures", "clean text", "effect"],
)
def test_cleaning_matches_duckdb_on_random_bodies(spark, tmp_path, query, sql):
    rng = random.Random(7)
    fragments = ["\n"] * 9 + ["--"] * 4
    fragments += [
        " ",
        "\r",
        IDEOGRAPHIC_SPACE,
        "\x1c",
        "-",
        ">",
        "a",
        "漲",
        "\N{ROCKET}",
    ]
    fragments += ["※ 編輯:", "www.", "ww", "w.", "http:/", "/"]
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    data_dir = write_tables(
        tmp_path,
        daily_articles=[stored(str(n), content=body) for n, body in enumerate(bodies)],
    )
    assert_same_rows(query(spark, data_dir), run_duckdb_query(data_dir, sql))


def test_large_bodies_are_cleaned_without_truncation(spark):
    bodies = ["a" + " " * 10**6 + "b", "漲\n" * 10**6 + "--\nsig", "\n--" * 10**5 + "x"]
    assert list(map(len, map(clean_bodies(spark, bodies).get, bodies))) == [
        10**6 + 2,
        2 * 10**6 - 1,
        0,
    ]


def test_whitespace_constants_match_python_isspace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    whitespace = "".join(filter(str.isspace, characters))
    assert text.WHITESPACE == whitespace
    check(
        spark,
        lambda value: regexp_replace(value, f"[^{text.WHITESPACE_CLASS}]", ""),
        {"".join(characters): whitespace},
    )


def test_character_ngrams_overlap(spark):
    check(
        spark,
        lambda value: text.character_ngrams(value, 2),
        {"哈哈哈": ["哈哈", "哈哈"], "a\nb": ["a\n", "\nb"], "a": []},
    )


def test_parse_header_time(spark):
    invalid_inputs = [
        "",
        "Jun  2 12:34:56 2026",
        "Tue Jun  2 12:34:56 2026 ",
        "Tue Jun  2 12:34:56 2026\n",
    ]
    invalid_inputs += ["Tue Jun 2 1:1:60 2026"]
    invalid_inputs += [
        "Tue Jun 31 1:1:1 2026",
        "Tue Jun 2 24:00:00 2026",
        "Tue Jun\t2 1:1:1 2026",
        "Tue Jun 2 1:1:1 0000",
        None,
    ]
    valid_cases = {
        "Tue Jun  2 12:34:56 2026": datetime(2026, 6, 2, 12, 34, 56),
        "MON dec 02   1:2:3 2026": datetime(2026, 12, 2, 1, 2, 3),
        "Sun Mar  8 02:30:00 2026": datetime(2026, 3, 8, 2, 30),
    }
    check(spark, dates.parse_header_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_nearest_year_breaks_ties_with_earlier_date(spark):
    cases = {
        "9/1": date(2027, 9, 1),
        "8/31": date(2028, 8, 31),
        "2/29": date(2028, 2, 29),
        "2/30": None,
        "x": None,
    }
    assert date(2028, 3, 2) - date(2027, 9, 1) == date(2028, 9, 1) - date(2028, 3, 2)
    check(
        spark,
        lambda value: dates.parse_listing_date(
            value, date(2028, 3, 2), nearest_year=True
        ),
        cases,
    )


def test_host_extraction_and_domain_matching(spark):
    hosts = {
        "https://user:pw@M.Forum.Example:8443/a b?c": "m.forum.example",
        "//forum.example": "forum.example",
        "http://forum.example@other.test/": "other.test",
        "http://other.test?@forum.example": "other.test",
        "http://notforum.example": "notforum.example",
        "http://forum.example.mirror.test": "forum.example.mirror.test",
        "http://[::1]:80/": "[::1]",
        "forum.example/a": None,
        "file:///a": None,
        None: None,
    }
    check(spark, urls.url_host, hosts)
    expected_matches = {
        url: host in ("forum.example", "m.forum.example") for url, host in hosts.items()
    }
    check(
        spark,
        lambda url: urls.matches_domains(url, ["forum.example", "second.example"]),
        expected_matches,
    )


def test_article_id_badge_and_category_parsing(spark):
    check(
        spark,
        urls.article_id_from_url,
        {"x/M.1.A.html?x=1": "M.1.A?x=1", "x/": "", "a.html.html": "a", None: None},
    )
    check(spark, posts.badge_or_zero, {None: "0", "": "0", "爆": "爆", "X1": "X1"})
    check(
        spark,
        posts.badge_votes,
        {
            "07": 7,
            "爆": 100,
            "X3": -30,
            "XX": -100,
            "X0": None,
            "100": None,
            "5\n": None,
        },
    )
    check(
        spark,
        posts.title_category,
        {"Re: [a[b] [c]": "a[b", "] [open": "", "［wide］": "", None: ""},
    )


def test_token_serialization_round_trips(spark):
    token_lists = [[], ["ab"], ["台積電", "ab", "ab", "2330"], None]
    assert evaluate_column_function(
        spark, tokens.print_tokens, token_lists, "array<string>"
    ) == [*map(str, token_lists[:3]), None]
    assert (
        evaluate_column_function(
            spark,
            tokens.parse_tokens,
            evaluate_column_function(
                spark, tokens.print_tokens, token_lists, "array<string>"
            ),
        )
        == token_lists
    )


def test_percent_text_matches_python_float_rounding(spark):
    values = [
        count / total * 100
        for total in (1, 7, 16, 80, 400, 2000, 4000)
        for count in range(total + 1)
    ]
    assert evaluate_column_function(spark, measures.percent_text, values, "double") == [
        f"{value:.1f}%" for value in values
    ]


@pytest.mark.parametrize(
    "keyword",
    ["tsmc", "évorq", "[新聞]", "^re:", "a.b", r"\w{3}$", r"\d", r"\b高", "a(?=b)|^$"],
)
def test_keyword_matching_agrees_with_python_regex(spark, keyword):
    titles = [
        "TSMC",
        "ÉVORQ",
        "Evorq",
        "新高",
        "Re: x",
        "x\nre:",
        "a\rb",
        "a\nb",
        "台積電\n",
        "３",
        "ab",
        "",
    ]
    expected = [bool(re.search(keyword, title, re.IGNORECASE)) for title in titles]
    assert (
        evaluate_column_function(
            spark, lambda title: filters.matches_keyword(title, keyword), titles
        )
        == expected
    )


def test_literal_empty_and_invalid_keywords(spark):
    cases = {"[新A]": True, "新": False, None: None}
    check(
        spark, lambda title: filters.matches_keyword(title, "[新a", regex=False), cases
    )
    check(spark, lambda title: filters.matches_keyword(title, ""), {None: True})
    check(
        spark,
        filters.is_valid_keyword,
        {None: True, "": True, "a|b": True, "(a": False, "[a": False, "*a": False},
    )


def test_time_range_filter(spark):
    timestamps = [
        datetime(2026, 6, 1, 23, 59, 59),
        datetime(2026, 6, 2),
        datetime(2030, 1, 1),
        None,
    ]

    def evaluate_filter(days):
        report_time = datetime(2026, 6, 3)
        return evaluate_column_function(
            spark,
            lambda ts: filters.in_time_range(ts, report_time, days),
            timestamps,
            "timestamp_ntz",
        )

    assert evaluate_filter(1) == [False, True, True, None]
    assert evaluate_filter(None) == [True, True, True, True]
    assert evaluate_filter(2**31 - 1) == [True, True, True, False]
