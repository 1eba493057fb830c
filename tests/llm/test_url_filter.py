"""Test URL rules against a Python reference, and the boosted trees on held-out URLs. All URLs are synthetic."""

import math
import random
import re
import time
from collections import Counter
from itertools import product
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from boardmood.llm import queries
from boardmood.llm.boosting import fit_boosted_trees
from boardmood.llm.queries import URL_RULES
from boardmood.llm.url_filter import (
    BLOCKED_KEYWORDS,
    UrlRule,
    entropy,
    fit_url_model,
    generate_weak_labels,
    evaluate_on_held_out_hosts,
    with_matching_rule,
    with_url_verdict,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_words,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import evaluate_column_function

EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.net/en/",
        "://",
        "x://net",
        "x://net/",
        "HTTP://WWW.Example.NET/en/a",
    ],
    *["http://example.net/EN/", "http://badexample.net/en/", "http://a.net:80/"],
    *["http://a.org?x=/fr/", "http://a.org/fr/#x?y", "http://É.ORG/fr/"],
    *[
        "a?b=http://example.com/de/\n1",
        "http://" + "a." * 20_000 + "net/" + "b/." * 20_000,
    ],
]


def apply_reference_rules(url):
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path, host = (
        re.split("[?#]", after_scheme[len(host) :])[0],
        host.encode().lower().decode(),
    )
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_match = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        longest_match and longest_match.host + longest_match.path,
        longest_match and longest_match.verdict,
    )


def assert_rules_take_precedence(row, url):
    host, path, rule, rule_verdict = apply_reference_rules(url)
    model_verdict = "block" if row.block_probability > 0.5 else "allow"
    assert (row.host, row.path, row.rule, row.verdict) == (
        host,
        path,
        rule,
        rule_verdict or model_verdict,
    )


def test_sample_pages_are_classified_without_python_udfs(spark, sample_dir):
    urls = {
        page["page_id"]: page["url"]
        for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    }
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    rows = verdicts_df.collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(verdicts_df))
    for row in rows:
        assert_rules_take_precedence(row, urls[row.page_id])
    unmatched = [
        (row.verdict, set(re.split("[.-]", row.host)) & set(BLOCKED_KEYWORDS))
        for row in rows
        if row.rule is None
    ]
    assert {verdict for verdict, _ in unmatched} == {"allow", "block"}
    assert (
        mean((verdict == "block") == bool(keywords) for verdict, keywords in unmatched)
        >= 0.95
    )


def test_weak_labels_use_rules_then_whole_word_host_keywords(spark):
    labels = {
        "x://casino.org/fr/": False,
        "x://a.net/": True,
        "x://My-Casino7.org/": True,
        "x://roads.org/ads": False,
    }
    pages_df = spark.createDataFrame([(url,) for url in [*labels, None]], "url string")
    assert dict(generate_weak_labels(pages_df, URL_RULES).collect()) == labels | {
        None: None
    }


def test_model_learns_lexical_and_suffix_features_and_handles_edge_cases(
    spark, as_if_large
):
    rng = random.Random(0)
    names = generate_words(0, 40)

    def generate_labeled_url():
        kind = rng.choice(["plain"] * 4 + ["digits", "parameters", "deep", "domain"])
        domain = rng.choice(
            names[:5] if kind == "domain" else names[5:] + names[5:6] * 30
        )
        path = "/".join(
            rng.choices(
                names, k=rng.randint(7, 9) if kind == "deep" else rng.randint(1, 4)
            )
        )
        query = "&".join(
            f"{name[0]}=a"
            for name in rng.choices(names, k=6 if kind == "parameters" else 1)
        )
        path = rng.getrandbits(80) if kind == "digits" else path
        return f"http://www.{domain}.example/{path}?{query}", kind != "plain"

    train_rows = (
        [generate_labeled_url() for _ in range(1500)]
        + [(url, None) for url in EDGE_CASE_URLS]
        + [(None, True)]
    )
    test_rows = [generate_labeled_url() for _ in range(400)] + [
        (url, None) for url in EDGE_CASE_URLS * 2
    ]
    train_df, test_df = (
        spark.createDataFrame(rows, "url string, blocked boolean")
        for rows in (train_rows, test_rows)
    )
    model = fit_url_model(with_conflicting_columns(train_df), n_trees=5)
    rows = with_url_verdict(
        with_conflicting_columns(test_df), URL_RULES, model
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(test_rows)
    assert sum((row.verdict == "block") == row.blocked for row in rows) >= 0.98 * 400
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert_rules_take_precedence(row, row.url)


def test_model_learns_provided_labels_and_generalizes_to_unseen_hosts(spark, tmp_path):
    paths = {True: "77341/90210?a=1&b=2&c=3", False: "about"}
    rows = [
        (n, f"x://{name}.example/{paths[n % 3 == 0]}", n % 3 == 0)
        for n, name in enumerate(generate_words(0, 300))
    ]
    labeled_df = spark.createDataFrame(
        rows, "page_id int, url string, blocked boolean"
    ).coalesce(1)
    confusion_counts = sorted(
        evaluate_on_held_out_hosts(labeled_df, n_trees=2, depth=1).collect()
    )
    assert [row[:2] for row in confusion_counts] == [(False, "allow"), (True, "block")]
    assert 30 < sum(row["count"] for row in confusion_counts) < 100
    labeled_df.write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = queries.url_verdicts(
        spark, str(tmp_path), labels=f"{tmp_path}/pages.parquet"
    ).collect()
    assert all((row.verdict == "block") == (row.page_id % 3 == 0) for row in verdicts)


def test_boosted_trees_match_exhaustive_row_level_split_search(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 8, (400, 3))
    labels = (features[:, 0] > 4) ^ (features[:, 1] > 1) ^ (rng.random(400) < 0.1)
    log_odds = np.full(400, math.log((labels.sum() + 1) / (400 - labels.sum() + 1)))
    for _ in range(2):
        probabilities, leaves = 1 / (1 + np.exp(-log_odds)), [np.ones(400, bool)]
        gradient, hessian = labels - probabilities, probabilities * (1 - probabilities)
        for _ in range(2):
            split_masks = [
                features[:, feature] <= threshold
                for feature, threshold in product(range(3), range(7))
            ]
            splits = (
                [(leaf & mask, leaf & ~mask) for mask in split_masks] for leaf in leaves
            )
            leaves = [
                child
                for candidates in splits
                for child in max(
                    candidates,
                    key=lambda split: sum(
                        (gradient @ s) ** 2 / (hessian @ s + 1) for s in split
                    ),
                )
            ]
        log_odds += sum(
            leaf * 0.5 * (gradient @ leaf) / (hessian @ leaf + 1) for leaf in leaves
        )

    rows = [
        (n, *values, label)
        for n, (values, label) in enumerate(zip(features.tolist(), labels.tolist()))
    ]
    df = spark.createDataFrame(
        rows, "n int, a int, b int, c int, label boolean"
    ).coalesce(1)
    model = fit_boosted_trees(
        df, ["a", "b", "c"], "label", n_trees=2, depth=2, learning_rate=0.5
    )
    actual = [
        probability
        for _, probability in sorted(df.select("n", model.probability()).collect())
    ]
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-6)


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [UrlRule("block", "b", "/aa"), UrlRule("allow", "a.b", "/")]
    rules += [UrlRule("allow", "c", "/"), UrlRule("block", "c", "/")]
    matched_df = with_matching_rule(
        spark.createDataFrame([("x://a.b/aa",), ("x://c/",)], "url string"), rules
    )
    assert matched_df.select("rule", "verdict").collect() == [
        ("a.b/", "allow"),
        ("c/", "block"),
    ]


def test_entropy_is_computed_over_characters(spark):
    texts = ["", "aaaa", "ab😀é", "aab"]
    assert evaluate_column_function(spark, entropy, texts) == pytest.approx(
        [0, 0, 2, math.log2(3) - 2 / 3]
    )
    distinct_chars = "".join(map(chr, range(0x20000, 0x20000 + 2**16)))
    start_time = time.monotonic()
    assert (
        evaluate_column_function(spark, entropy, [distinct_chars])
        == pytest.approx([16])
        and time.monotonic() - start_time < 10
    )


def test_only_rules_block_when_training_data_is_empty(spark):
    empty_df, urls_df = (
        spark.createDataFrame(rows, "url string")
        for rows in ([], [("x://a.net/",), ("x://a.com/",)])
    )
    model = fit_url_model(generate_weak_labels(empty_df, URL_RULES))
    assert [
        row.verdict for row in with_url_verdict(urls_df, URL_RULES, model).collect()
    ] == ["block", "allow"]
    assert with_url_verdict(empty_df, [], model).collect() == []
