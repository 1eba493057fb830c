"""Tests for the helpers that run in Python workers. All pages and texts are synthetic."""

import math
import subprocess
import sys
from html.parser import HTMLParser

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from boardmood.kernels import word_cuts
from boardmood.kernels.classifiers import ERROR_PREDICTION, classify_in_batches
from boardmood.kernels.links import resolve_link
from boardmood.kernels.page_nodes import HtmlTokenParser, build_node_tree
from tests import brute_force as plain

# Examples from RFC 3986, section 5.4, for the base URI http://a/b/c/d;p?q.
RESOLVED_LINKS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../../": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
}


def test_resolve_link_follows_rfc_3986():
    assert {
        href: resolve_link("http://a/b/c/d;p?q", href) for href in RESOLVED_LINKS
    } == RESOLVED_LINKS


def test_resolve_link_does_not_normalize_urls():
    assert resolve_link("HTTP://Host", "a//b?") == "HTTP://Host/a//b?"
    assert resolve_link("http://a/", "//[broken/x/../y") == "http://[broken/y"
    assert resolve_link("http://a/", "") is None


def test_nodes_are_flat_rows_in_document_order():
    tokens = [
        "x",
        "<p id=i class='c d'>",
        "1 ",
        "</b>",
        "&lt; 2",
        "<!--",
        "3",
        "<br>",
        "<a href=b>",
        "y",
        "</p>",
        "z",
    ]
    elements, texts = build_node_tree("http://a/", map(HtmlTokenParser().read, tokens))
    assert elements == [
        (2, 1, "p", "i", ["c", "d"], None, 3, 13),
        (8, 1, "br", None, [], None, 9, 9),
        (10, 2, "a", None, [], "http://a/b", 11, 13),
    ]
    assert texts == [
        (0, -1, "x"),
        (4, 0, "1 < 2"),
        (6, 0, "3"),
        (12, 2, "y"),
        (14, -1, "z"),
    ]


def test_parser_overrides_only_public_callbacks():
    overridden = {
        name
        for name in vars(HtmlTokenParser)
        if hasattr(HTMLParser, name) and not name.startswith("__")
    }
    assert overridden == {"handle_starttag", "handle_startendtag", "handle_endtag"}


TEXTS = st.lists(
    st.text("甲乙丙aB1 \n\N{IDEOGRAPHIC SPACE}", max_size=12)
    | st.text("甲乙", max_size=9),
    min_size=1,
)
WORDS = st.text("甲乙", min_size=1, max_size=4) | st.text(
    "甲丙aB1\N{ROCKET}", min_size=1, max_size=3
)
DICTIONARIES = st.dictionaries(
    WORDS, st.none() | st.integers(0, 6) | st.just(10**18 - 1)
)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS, DICTIONARIES)
def test_longest_match_segmentation_matches_brute_force(texts, frequencies):
    lexicon = word_cuts.build_lexicon(frequencies)
    tokens = word_cuts.segment_texts(
        texts, word_cuts.longest_match, lexicon
    ).to_pylist()
    unmatched_runs = word_cuts.segment_texts(
        texts, word_cuts.unmatched_runs, lexicon
    ).to_pylist()
    assert list(zip(tokens, unmatched_runs)) == [
        plain.segment_longest_match(text, frequencies) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS, DICTIONARIES)
def test_max_probability_segmentation_matches_brute_force(texts, frequencies):
    total = sum(count or 1 for count in frequencies.values()) or 1
    segmentations = word_cuts.segment_texts(
        texts, word_cuts.most_probable, word_cuts.build_lexicon(frequencies)
    ).to_pylist()
    for text, segmentation in zip(texts, segmentations, strict=True):
        tokens, log_prob = plain.segment_max_probability(text, frequencies, total)
        assert segmentation["tokens"] == tokens
        assert math.isclose(segmentation["log_prob"], log_prob, abs_tol=1e-9)


def test_tie_tolerance_is_cumulative_within_each_run():
    # Choosing 甲乙 over 乙丙 loses 6e-10 in log probability, which the tolerance allows only once per run.
    frequencies = {"甲乙": 10**10, "乙丙": 10**10 + 6}
    text = "甲乙丙甲乙丙甲乙丙 甲乙丙"
    [segmentation] = word_cuts.segment_texts(
        [text], word_cuts.most_probable, word_cuts.build_lexicon(frequencies)
    ).to_pylist()
    assert (
        segmentation["tokens"]
        == ["甲乙", "乙丙", "乙丙", "甲乙"]
        == plain.segment_max_probability(text, frequencies, 2 * 10**10 + 6)[0]
    )


def test_long_run_with_all_ties_is_segmented_in_linear_time():
    lexicon = word_cuts.build_lexicon({"哈哈": 1, "哈": 3, "x": 5})
    [segmentation] = word_cuts.segment_texts(
        ["哈" * 100_000], word_cuts.most_probable, lexicon
    ).to_pylist()
    assert math.isclose(segmentation["log_prob"], 100_000 * math.log(1 / 3))


def test_texts_longer_than_batch_size_are_fully_segmented():
    batch_size = word_cuts.CHARS_PER_BATCH
    texts = ["甲乙" * batch_size, "", "甲乙", "丙" * batch_size + "甲乙"]
    tokens = word_cuts.segment_texts(
        texts, word_cuts.longest_match, word_cuts.build_lexicon({"甲乙": 1})
    ).to_pylist()
    assert tokens == [["甲乙"] * batch_size, [], ["甲乙"], ["甲乙"]]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab!?", min_size=1)), st.integers(1, 9))
def test_classification_failure_is_isolated_to_failing_text(texts, batch_size):
    def classify(batch):
        if any("!" in text for text in batch):
            raise RuntimeError("cannot score")
        return [(text, 1.0) for text in batch if "?" not in text]

    expected = [
        text and (ERROR_PREDICTION if set(text) & set("!?") else (text, 1.0))
        for text in texts
    ]
    assert classify_in_batches(classify, texts, batch_size) == expected


def test_kernels_run_on_workers_without_package_installed(tmp_path):
    def task():
        _, [(_, _, body)] = build_node_tree(
            "u", map(HtmlTokenParser().read, ["<p id=main-content>", "ab c"])
        )
        return word_cuts.segment_texts(
            [body], word_cuts.longest_match, word_cuts.build_lexicon({})
        ).to_pylist()

    worker_script = "import pickle, sys; sys.modules['boardmood'] = None; print(pickle.load(sys.stdin.buffer)())"
    output = subprocess.check_output(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(task),
        cwd=tmp_path,
    )
    assert output.strip() == b"[['ab']]"
