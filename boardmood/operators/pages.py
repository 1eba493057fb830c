"""Extracts page fields from saved fetches ``(fetch_id, url, html, fetched_at)``.

HTML accounts for most of an archive's size, so it is never shuffled. Fetches are selected using only ids and URLs,
and the selected pages are then parsed in the scan tasks.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from boardmood.functions.dates import parse_header_time
from boardmood.functions.posts import badge_or_zero
from boardmood.functions.text import trim_whitespace
from boardmood.functions.urls import article_id_from_url, matches_domains, url_host
from boardmood.operators.hot_keys import will_be_broadcast
from boardmood.operators.nodes import NodeListBuilder
from boardmood.operators.sieves import split_by_bloom_filter
from boardmood.sources.tables import shard_scan

# An article's header gives author, board, title and time, in that order.
HEADER_TIME_INDEX = 3


class PageLayout(NamedTuple):
    """CSS selectors for page fields: ``tag``, ``tag.class`` or ``#id``, optionally preceded by ancestor selectors.

    Selectors for entry fields are relative to the entry, and those for comment fields are relative to the comment.
    """

    entry: str = "div.r-ent"
    entry_link: str = "div.title a"
    entry_author: str = "div.meta div.author"
    entry_date: str = "div.meta div.date"
    entry_badge: str = "div.nrec span"
    paging_link: str = "div.btn-group-paging a"
    older_link_place: int = 2
    header_value: str = "span.article-meta-value"
    body: str = "#main-content"
    comment: str = "#main-content div.push"
    comment_reader: str = "span.who"
    comment_text: str = "span.says"


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``fetch_id`` per URL. Expects no HTML; each task shuffles one row per URL."""
    value_cols = [column for column in fetches.columns if column != "url"]
    return (
        fetches.groupBy("url")
        .agg(min_by(struct(*value_cols), "fetch_id").alias("first"))
        .select("url", "first.*")
    )


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the fetches that returned a page, even an empty one."""
    return fetches.filter(col("html").isNotNull())


def get_saved_fetch_ids(fetches: DataFrame) -> DataFrame:
    """Return ``(url, fetch_id)`` for each URL's saved page, which is its first successful fetch."""
    return (
        filter_successful_fetches(fetches)
        .groupBy("url")
        .agg(F.min("fetch_id").alias("fetch_id"))
    )


def parse_selected_fetches(
    fetches: DataFrame, selected: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``parse`` to the fetches whose ``fetch_id`` is in ``selected``, adding the columns of ``selected``.

    If ``selected`` fits the broadcast threshold, it is joined before parsing, so ``parse`` must pass its columns through.
    Otherwise the scan is prefiltered with a fixed-size Bloom filter, and the few false positives are dropped after parsing.
    """
    pages = shard_scan(filter_successful_fetches(fetches), "fetch_id")
    if will_be_broadcast(selected):
        return parse(pages.join(broadcast(selected), "fetch_id"))
    return parse(
        split_by_bloom_filter(pages, col("fetch_id"), selected.select("fetch_id"))[0]
    ).join(selected, "fetch_id")


def parse_saved_pages(
    fetches: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``parse`` to each URL's saved page. Fetches are deduplicated first because parsing is expensive."""
    return parse_selected_fetches(
        fetches, get_saved_fetch_ids(fetches).select("fetch_id"), parse
    )


def summarize_fetches(fetches: DataFrame) -> DataFrame:
    """Return each URL's first successful fetch, with its attempt and failure counts."""
    page_metadata = struct(
        "fetch_id", "fetched_at", length("html").cast("long").alias("html_chars")
    )
    outcomes = fetches.select(
        "url", when(col("html").isNotNull(), page_metadata).alias("page")
    )
    return (
        outcomes.groupBy("url")
        .agg(
            F.min("page").alias("saved"),
            count("*").alias("n_fetches"),
            count_if(col("page").isNull()).alias("n_failed"),
        )
        .select("url", "saved.*", "n_fetches", "n_failed")
    )


def classify_hosts(urls: DataFrame, domains: tuple[str, ...]) -> DataFrame:
    """Return each distinct URL with its host and whether the host belongs to an allowed domain."""
    url = col("url")
    return (
        urls.select(url)
        .distinct()
        .withColumns({"host": url_host(url), "allowed": matches_domains(url, domains)})
    )


def _extract_entries(builder: NodeListBuilder, layout: PageLayout) -> Column:
    blocks = builder.elements(layout.entry)
    selectors = {
        "author": layout.entry_author,
        "list_date": layout.entry_date,
        "badge": layout.entry_badge,
    }
    texts = [
        builder.first_in(blocks, builder.text_field(selector)).alias(name)
        for name, selector in selectors.items()
    ]
    links = builder.first_in(blocks, builder.link_field(layout.entry_link)).alias(
        "first_link"
    )

    def build_entry(fields: Column) -> Column:
        title = fields["first_link"]["text"]
        url = nullif(fields["first_link"]["link"], lit(""))
        return struct(
            title.alias("title"),
            url.alias("url"),
            *(fields[name].alias(name) for name in selectors),
        )

    return transform(arrays_zip(links, *texts), build_entry)


def _extract_older_link(builder: NodeListBuilder, layout: PageLayout) -> Column:
    def is_older_link(button: Column) -> Column:
        return (button["child_number"] == layout.older_link_place) & button[
            "link"
        ].isNotNull()

    return get(F.filter(builder.elements(layout.paging_link), is_older_link), 0)["link"]


def _extract_body(builder: NodeListBuilder, layout: PageLayout) -> Column:
    bodies = builder.elements(layout.body)
    child_texts = F.filter(
        "texts",
        lambda text: get("elements", text["parent"])["pos"] == get(bodies, 0)["pos"],
    )
    return trim_whitespace(array_join(child_texts["value"], ""))


def _extract_comments(builder: NodeListBuilder, layout: PageLayout) -> Column:
    blocks = builder.elements(layout.comment)
    selectors = {"reader": layout.comment_reader, "text": layout.comment_text}
    return arrays_zip(
        *(
            builder.first_in(blocks, builder.text_field(selector)).alias(name)
            for name, selector in selectors.items()
        )
    )


def parse_listings(fetches: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Parse each listing fetch into ``(fetch_id, page_url, entries, older_url)``."""
    builder = NodeListBuilder(fetches)
    parsed = builder.select(
        entries=_extract_entries(builder, layout),
        older_link=_extract_older_link(builder, layout),
    )
    return parsed.selectExpr(
        "fetch_id", "url AS page_url", "entries", "nullif(older_link, '') AS older_url"
    )


def explode_listing_entries(listings: DataFrame) -> DataFrame:
    """Explode parsed listings into one row per post. Deleted posts have no link, title or id."""
    return listings.select(
        "fetch_id", "page_url", posexplode("entries").alias("pos", "entry")
    ).select(
        "fetch_id",
        "page_url",
        "pos",
        "entry.title",
        "entry.url",
        article_id_from_url(col("entry.url")).alias("article_id"),
        "entry.author",
        "entry.list_date",
        badge_or_zero(col("entry.badge")).alias("push_count"),
    )


def parse_articles(fetches: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Replace ``html`` with the article's ``meta_values``, ``header_time`` and ``content``, parsing each page once.

    The content is the body's direct child text, excluding the header, comments and any other nested markup.
    """
    builder = NodeListBuilder(fetches.withColumn("has_page", col("html").isNotNull()))
    meta_values = col(builder.texts(layout.header_value))["value"]
    content = when(col("has_page"), _extract_body(builder, layout))
    parsed = builder.select(meta_values=meta_values, content=content).drop("has_page")
    return parsed.withColumn(
        "header_time", parse_header_time(get("meta_values", HEADER_TIME_INDEX))
    )


def parse_discussions(
    fetches: DataFrame, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Replace ``html`` with the article's ``content`` and ``comments``, each with a nullable ``reader`` and ``text``."""
    builder = NodeListBuilder(fetches)
    return builder.select(
        content=_extract_body(builder, layout),
        comments=_extract_comments(builder, layout),
    )


def _count_selector_matches(fetches: DataFrame, selectors: dict[str, str]) -> DataFrame:
    def count_per_page(pages: DataFrame) -> DataFrame:
        builder = NodeListBuilder(pages)
        return builder.select(
            **{
                field: size(builder.elements(selector))
                for field, selector in selectors.items()
            }
        )

    def aggregate_field(field: str) -> Column:
        page_counts = count("*").alias("n_pages"), count_if(col(field) > 0).alias(
            "n_pages_with"
        )
        return struct(
            lit(field).alias("field"),
            *page_counts,
            zeroifnull(F.sum(field)).alias("n_elements"),
        )

    return (
        parse_saved_pages(fetches, count_per_page)
        .agg(array(*map(aggregate_field, selectors)).alias("all"))
        .select(inline("all"))
    )


def compute_layout_coverage(
    listing_pages: DataFrame,
    article_pages: DataFrame,
    layout: PageLayout = PageLayout(),
) -> DataFrame:
    """For each layout ``field``, count the saved pages of its kind, the pages with a match, and the matching elements.

    When a forum changes its markup, extraction silently returns nothing. This report shows which selector broke.
    """
    listing_selectors = {"entry": layout.entry, "paging_link": layout.paging_link}
    article_selectors = {
        "header_value": layout.header_value,
        "body": layout.body,
        "comment": layout.comment,
    }
    for block, selectors in ("entry", listing_selectors), (
        "comment",
        article_selectors,
    ):
        nested_selectors = {
            field: selector
            for field, selector in layout._asdict().items()
            if field.startswith(f"{block}_")
        }
        selectors |= {
            field: f"{selectors[block]} {selector}"
            for field, selector in nested_selectors.items()
        }
    return _count_selector_matches(listing_pages, listing_selectors).union(
        _count_selector_matches(article_pages, article_selectors)
    )
