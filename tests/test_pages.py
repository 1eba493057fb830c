"""Tests for HTML field extraction, checked against a DOM-based reference implementation. All pages are synthetic."""

import random
import time

import pytest
from pyspark.sql.functions import col

from boardmood.operators.nodes import NodeListBuilder
from boardmood.operators.pages import (
    PageLayout,
    explode_listing_entries,
    parse_articles,
    parse_discussions,
    parse_listings,
)
from tests import brute_force as plain

BODY_CASES = [
    ("a<div>x<div>y</div>z</div>b</div>after", "ab"),
    ("a<br>b<BR/>c<img src=x>d<span/>e", "abcde"),
    (
        "a<!-- </div> -->b<script>if (1<2) '</div>'</script>c<STYLE a>p{}</style >d",
        "abcd",
    ),
    ("1 < 2 <3 &amp;&#x6F32;&nbsp;&unknown; >", "1 < 2 <3 &漲\xa0&unknown; >"),
    ("a<span title='</div>' x=\">\">x</span>b", "ab"),
    ("a<span>x</div>after", "a"),
    ("a</span></b>b", "ab"),
    ("a<p>x<p>y</p>b<p>z<div></div>c", "abc"),
    ("a<a href=/x/>link</a>b", "ab"),
    ("a&#" + "9" * 5000 + ";&#xD800;", "a" + "\N{REPLACEMENT CHARACTER}" * 2),
    ("a<span cla", "a"),
    ("a<!-->b<!--->c<!--x--!>d<!-- -- > -->e", "abcde"),
    ("a<script>x</script foo>b<textarea></div></TEXTAREA/>c", "abc"),
    ("a<param name=x>b<![if x]>c<![ odd>d<?xml?>e", "abcde"),
    ("a &amp", "a &"),
    ("a<!-- never closed </div>", "a"),
    ("a" + "<b>" * 5000 + "x" + "</b>" * 5000 + "b", "ab"),
    ("a<span title='<!--'>x</span>b--!>c<b x=<script></b>d", "ab--!>cd"),
    ("a<svg><title/></svg>b<script>never closed</div>", "ab"),
    ("a<span title='cut > off", "a"),
]
PREVIOUS_PAGE_LINK_CASES = [
    ("text<img><!-- c --><a href=b>", "http://a/b"),
    ("<script></script><a href=b>", "http://a/b"),
    (
        "<a href=a></a><a></a><a href=c></a><p><i></i><a href='d?x=1&copy=2&amp;y'>",
        "http://a/d?x=1&copy=2&y",
    ),
    ("<a href=a></a><a href></a><p><i></i><a href=d>", None),
    ("<a href=a>", None),
]
START_TAGS = [
    *(
        f'div class="x {name}"'
        for name in (
            "r-ent",
            "title",
            "meta",
            "author",
            "date",
            "nrec",
            "btn-group-paging",
        )
    ),
    *(
        "DIV ID=main-content",
        "span",
        "span class='article-meta-value'",
        "b data-k='a>b'",
        "div class='meta author'",
    ),
    *("div class=push", "span class=who", "span class=says"),
]
LEAVES = [
    "x",
    " y\n",
    "&lt;&#x6F32;",
    "<br>",
    "<!-- <div> -->",
    "<a href='../a?b&amp;c'>t</a>",
    "<a>u</a>",
]


def create_fetches_df(spark, pages, url="http://a/"):
    rows = [(fetch_id, url, page) for fetch_id, page in enumerate(pages)]
    return spark.createDataFrame(rows, "fetch_id bigint, url string, html string")


def parse_and_collect(parse_fn, spark, pages, layout=PageLayout(), url="http://a/"):
    return sorted(parse_fn(create_fetches_df(spark, pages, url), layout).collect())


def test_body_contains_only_direct_text_nodes(spark):
    prefix = "<!DOCTYPE html><title><div id=main-content></title><span><DIV class=x ID=main-content>"
    rows = parse_and_collect(
        parse_articles, spark, [prefix + inner_html for inner_html, _ in BODY_CASES]
    )
    assert [(row.meta_values, row.content) for row in rows] == [
        ([], body) for _, body in BODY_CASES
    ]


def test_parses_large_malformed_html_in_linear_time(spark):
    patterns = [("<div class=r-ent>", "<div class=nrec><span>1"), ("<b>", "</i>")]
    patterns += [
        ("", fragment)
        for fragment in ("<!--", "<a ", "</script ", "<script>", "<a b='")
    ]
    counts = [2**20 // len(head + tail) for head, tail in patterns]
    pages = [
        "<div id=main-content>text" + head * count + tail * count
        for (head, tail), count in zip(patterns, counts)
    ]
    start_time = time.monotonic()
    assert {row.content for row in parse_and_collect(parse_articles, spark, pages)} == {
        "text"
    }
    entries_df = explode_listing_entries(
        parse_listings(create_fetches_df(spark, pages))
    )
    assert entries_df.filter("push_count = '1'").count() == counts[0]
    assert time.monotonic() - start_time < 30


def test_header_values_preserve_document_order(spark):
    page = '<span class="a article-meta-value">1<span class=article-meta-value>2<b>x</b></span>3</span><span>y</span>'
    rows = parse_and_collect(parse_articles, spark, [page, None])
    assert [(row.meta_values, row.content) for row in rows] == [
        (["1", "2", "3"], ""),
        ([], None),
    ]


def test_previous_page_link_is_second_child_with_href(spark):
    rows = parse_and_collect(
        parse_listings,
        spark,
        [
            f'<div class="btn-group-paging">{buttons}'
            for buttons, _ in PREVIOUS_PAGE_LINK_CASES
        ],
    )
    assert [(row.entries, row.older_url) for row in rows] == [
        ([], expected_url) for _, expected_url in PREVIOUS_PAGE_LINK_CASES
    ]


def test_unclosed_entries_each_keep_their_own_fields(spark):
    page = "".join(
        f"<div class=r-ent><div class=meta><div class=author>{i}</div>"
        for i in range(300)
    )
    [row] = parse_and_collect(parse_listings, spark, [page])
    assert [entry.author for entry in row.entries] == list(map(str, range(300)))


def generate_random_html(rng, depth):
    if not depth or rng.random() < 0.3:
        return rng.choice(LEAVES)
    tag = rng.choice(START_TAGS)
    children = [generate_random_html(rng, depth - 1) for _ in range(rng.randrange(6))]
    return f"<{tag}>{''.join(children)}</{tag.split()[0]}>"


def test_random_pages_match_dom_reference(spark):
    rng, url = random.Random(4), "http://h/p/q"
    pages = [generate_random_html(rng, 6) for _ in range(600)]
    results = (
        parse_and_collect(parse_fn, spark, pages, url=url)
        for parse_fn in (parse_listings, parse_articles, parse_discussions)
    )
    for page, listing, article, discussion in zip(pages, *results, strict=True):
        fetch, fields = {"fetch_id": 0, "url": url, "html": page}, [
            "title",
            "url",
            "author",
            "list_date",
            "push_count",
        ]
        expected = [tuple(map(entry.get, fields)) for entry in plain.entries(fetch)]
        assert [
            (*entry[:-1], entry.badge or "0") for entry in listing.entries
        ] == expected
        assert listing.older_url == plain.older_url(fetch)
        assert (article.meta_values, article.content) == (
            plain.extract_header_values(fetch),
            plain.body(fetch),
        )
        assert (discussion.content, discussion.comments) == (
            plain.body(fetch),
            plain.comments(fetch),
        )


def test_parses_listing_with_custom_layout(spark):
    layout = PageLayout(
        entry="li.post",
        entry_link="a",
        entry_author="i",
        entry_date="u",
        entry_badge="b.votes",
    )
    page = "<li class=post><a href=1><em>one</em> more</a><i>ann</i><li class=post><u>6/2</u><b class=votes>3"
    expected_entries = [
        ("one", "http://a/1", "ann", None, None),
        (None, None, None, "6/2", "3"),
    ]
    assert [
        (row.entries, row.older_url)
        for row in parse_and_collect(parse_listings, spark, [page], layout)
    ] == [(expected_entries, None)]


def test_descendant_selector_steps_match_distinct_elements(spark):
    builder = NodeListBuilder(
        create_fetches_df(
            spark,
            ["<div>1<div>2<b class=k>3<div>4</div></b><div>5</div></div></div><div>6"],
        )
    )
    selectors = {"twice": "div div", "thrice": "div div div", "classed": "DIV .k div"}
    row = builder.select(
        **{
            name: col(builder.texts(selector))["value"]
            for name, selector in selectors.items()
        }
    ).first()
    assert (row.twice, row.thrice, row.classed) == (["2", "4", "5"], ["4", "5"], ["4"])


@pytest.mark.parametrize("selector", ["", "div > a", "a[href]", "div.x' OR '1"])
def test_rejects_unsupported_selector_syntax(spark, selector):
    with pytest.raises(ValueError, match="is not a series"):
        parse_listings(create_fetches_df(spark, []), PageLayout(entry=selector))
