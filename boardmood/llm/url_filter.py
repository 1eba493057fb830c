"""Allows or blocks URLs using explicit rules, falling back to boosted trees trained on URL features.

Only DataFrame and built-in SQL functions are used, so no Python runs on the executors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    get,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from boardmood.llm.batches import temp_column_name
from boardmood.llm.boosting import BoostedTrees, bin_feature, fit_boosted_trees
from boardmood.operators.hot_keys import lookup
from boardmood.scratch import materialize

ALLOW, BLOCK = "allow", "block"
NUM_FOLDS = 5
# Host suffixes to compute statistics for, mapped to their number of DNS labels.
SUFFIX_LABEL_COUNTS = {"top_level": 1, "domain": 2}
# Host keywords that indicate commonly blocklisted site categories.
BLOCKED_KEYWORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "gambling",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}."
            )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def with_matching_rule(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, plus the matching ``rule`` and its ``verdict`` (null if none matches).

    The longest matching rule takes precedence. Ties are broken by the longer host, then by block over allow.
    """
    host, path = col("host"), col("path")
    rule_name = verdict = when(lit(False), lit(None).cast("string"))
    for rule in sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )[::-1]:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_name = rule_name.when(is_match, rule.host + rule.path)
        verdict = verdict.when(is_match, rule.verdict)
    parsed_df = pages_df.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    return parsed_df.withColumns({"rule": rule_name, "verdict": verdict})


def _count_chars(text: Column, chars: str) -> Column:
    return length(text) - length(translate(text, chars, ""))


def entropy(text: Column) -> Column:
    """Compute a text's character-level Shannon entropy in bits, from the run lengths of its sorted characters."""

    def compute_entropy(sorted_chars: Column) -> Column:
        def get_run_end(char: Column, index: Column) -> Column:
            return when(~char.eqNullSafe(get(sorted_chars, index + 1)), index + 1)

        def accumulate_run(acc: Column, run_end: Column) -> Column:
            probability = (run_end - acc["end"]) / size(sorted_chars)
            return struct(
                run_end.alias("end"),
                (acc["bits"] - probability * log2(probability)).alias("bits"),
            )

        initial = struct(lit(0).alias("end"), lit(0.0).alias("bits"))
        return aggregate(
            array_compact(transform(sorted_chars, get_run_end)), initial, accumulate_run
        )["bits"]

    # Wrap in a single-element array so that Spark sorts the characters once instead of at every reference.
    return transform(array(sort_array(split(text, ""))), compute_entropy)[0]


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the binned features derived from the URL string alone. A null URL is treated as empty."""
    url = coalesce(url, lit(""))
    host, path, query = (
        url_host(url),
        url_path(url),
        regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    )
    return {
        "length": bin_feature(log2(length(url) + 1), 12),
        "host_length": bin_feature(length(host), 128),
        "host_depth": bin_feature(_count_chars(host, "."), 64),
        "host_hyphens": bin_feature(_count_chars(host, "-"), 64),
        "path_depth": bin_feature(regexp_count(path, lit("/[^/]")), 64),
        "digit_ratio": bin_feature(
            try_divide(_count_chars(url, string.digits), length(url)), 1
        ),
        "entropy": bin_feature(entropy(url), 8),
        "n_parameters": bin_feature(regexp_count(query, lit("[^&;]+")), 64),
        "query_length": bin_feature(log2(length(query) + 1), 12),
        "top_level_length": bin_feature(length(substring_index(host, ".", -1)), 64),
        "extension_length": bin_feature(
            length(regexp_extract(path, r"\.([^./]*+)\z", 1)), 64
        ),
    }


def _fold_id() -> Column:
    return pmod(xxhash64("url"), lit(NUM_FOLDS)).cast("int")


def _host_suffix(n_labels: int) -> Column:
    return substring_index(url_host(col("url")), ".", -n_labels)


def _out_of_fold_suffix_stats(labeled_df: DataFrame, n_labels: int) -> DataFrame:
    """For each suffix and fold, count the labeled and the blocked URLs in all other folds.

    Features use only these out-of-fold counts, so a URL's own label never leaks into them.
    """
    fold_filters = [col("fold") != fold for fold in range(NUM_FOLDS)]
    keyed_df = labeled_df.select(
        _host_suffix(n_labels).alias("suffix"), _fold_id().alias("fold"), "blocked"
    )
    stats_df = keyed_df.groupBy("suffix").agg(
        array(*(count_if(is_out_of_fold) for is_out_of_fold in fold_filters)).alias(
            "n_seen"
        ),
        array(
            *(
                count_if(is_out_of_fold & col("blocked"))
                for is_out_of_fold in fold_filters
            )
        ).alias("n_blocked"),
    )
    return materialize(stats_df, "suffix_statistics")


def _with_features(urls_df: DataFrame, suffix_stats: dict[str, DataFrame]) -> DataFrame:
    n_seen, n_blocked = (
        coalesce(col(name)[_fold_id()], lit(0)) for name in ("n_seen", "n_blocked")
    )
    for name, stats_df in suffix_stats.items():
        suffix_features = {
            f"{name}_block_rate": bin_feature((n_blocked + 1) / (n_seen + 2), 1),
            f"{name}_frequency": bin_feature(log2(n_seen + 1), 64),
        }
        urls_df = lookup(
            urls_df.withColumn("suffix", _host_suffix(SUFFIX_LABEL_COUNTS[name])),
            stats_df,
            "suffix",
            "url",
            "left",
        )
        urls_df = urls_df.withColumns(suffix_features).drop(*stats_df.columns)
    return urls_df.withColumns(lexical_features(col("url")))


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the suffix statistics used for their features. The statistics are never collected."""

    trees: BoostedTrees
    statistics: dict[str, DataFrame]


def fit_url_model(
    labeled_df: DataFrame, n_trees: int = 12, depth: int = 3, learning_rate: float = 0.5
) -> UrlModel:
    """Train on all rows of ``url`` and boolean ``blocked``. Null labels are dropped; rows are not deduplicated."""
    labeled_df = labeled_df.select("url", "blocked").filter(col("blocked").isNotNull())
    suffix_stats = {
        name: _out_of_fold_suffix_stats(labeled_df, n_labels)
        for name, n_labels in SUFFIX_LABEL_COUNTS.items()
    }
    train_df = _with_features(labeled_df, suffix_stats)
    feature_cols = [name for name in train_df.columns if name not in labeled_df.columns]
    return UrlModel(
        fit_boosted_trees(
            train_df, feature_cols, "blocked", n_trees, depth, learning_rate
        ),
        suffix_stats,
    )


def generate_weak_labels(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    keywords: Sequence[str] = BLOCKED_KEYWORDS,
) -> DataFrame:
    """Generate heuristic training labels for use when no manual labels are available.

    A URL that matches a rule gets that rule's verdict. Otherwise it is blocked if any alphabetic token in its host is
    one of the keywords, and allowed if not. The label is null if there is neither a matching rule nor a host.
    """
    has_keyword = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(keywords)).cast("array<string>")
    )
    is_blocked = coalesce(col("verdict") == BLOCK, when(col("host") != "", has_keyword))
    return with_matching_rule(pages_df.select("url"), rules).select(
        "url", is_blocked.alias("blocked")
    )


def with_url_verdict(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    If no rule matches, a URL is blocked only when its probability exceeds the threshold, so a tie or a model trained
    on empty data allows it. A null URL, or one without ``://``, has an empty host and path and is scored by the model.
    """
    row_col = temp_column_name()
    features_df = _with_features(
        pages_df.select(struct("*").alias(row_col), "url"), model.statistics
    )
    probability_col = temp_column_name()
    scored_df = features_df.select(
        f"{row_col}.*", model.trees.probability().alias(probability_col)
    )
    with_rules_df = (
        with_matching_rule(scored_df, rules)
        .withColumn("block_probability", col(probability_col))
        .drop(probability_col)
    )
    predicted_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return with_rules_df.withColumn("verdict", coalesce("verdict", predicted_verdict))


def evaluate_on_held_out_hosts(labeled_df: DataFrame, **fit_options) -> DataFrame:
    """Return a confusion matrix: the ``count`` of held-out URLs by label ``blocked`` and predicted ``verdict``.

    A fifth of the hosts are held out, and the model is trained on the rest with ``fit_options``.
    """
    valid_df = labeled_df.select("url", "blocked").filter("blocked IS NOT NULL")
    is_held_out = pmod(xxhash64(url_host(col("url"))), lit(NUM_FOLDS)) == 0
    predictions_df = with_url_verdict(
        valid_df.filter(is_held_out),
        [],
        fit_url_model(valid_df.filter(~is_held_out), **fit_options),
    )
    return predictions_df.groupBy("blocked", "verdict").count()
