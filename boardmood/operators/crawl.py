"""What a crawl of one day decides, as joins over the pages it saved.

A crawl starts at each board's newest listing, pages backwards until it has passed the target day, and
fetches the posts listed under that day. ``listings`` are saved listings as :func:`saved_listings` gives them.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    size,
    struct,
    transform,
    when,
)

from boardmood.functions.dates import parse_listing_date
from boardmood.functions.text import trim_whitespace
from boardmood.functions.urls import matches_domains
from boardmood.operators.chains import traverse_chains
from boardmood.operators.hot_keys import lookup
from boardmood.operators.pages import (
    PageLayout,
    explode_listing_entries,
    parse_articles,
    parse_selected_fetches,
    parse_listings,
    parse_saved_pages,
    get_saved_fetch_ids,
)
from boardmood.scratch import materialize

REQUEST_FIELDS = ["article_id", "title", "author", "list_date", "push_count"]
ITEM_COLUMNS = [
    "url",
    "fetch_id",
    "article_id",
    "title",
    "author",
    "date_text",
    "content",
    "push_count",
]


@dataclass(frozen=True)
class Crawl:
    """What to collect: the posts of ``target_day`` on the allowed ``domains``.

    With ``first_day``, the posts of every day from that one to the target day. Listings give no year, so the
    target day's is assumed; ``nearest_year`` takes the nearest one instead, which matters around New Year.
    """

    target_day: date
    domains: tuple[str, ...]
    first_day: date | None = None
    nearest_year: bool = False
    layout: PageLayout = PageLayout()

    def entry_date(self, list_date: Column) -> Column:
        """The date of a listing entry, or null if it has no real one."""
        spans_new_year = (
            self.first_day is not None and self.first_day.year != self.target_day.year
        )
        return parse_listing_date(
            list_date, self.target_day, self.nearest_year or spans_new_year
        )

    def day_class(self, entry_date: Column) -> Column:
        """Whether a date is 'newer' than the wanted days, a 'target', 'older' or 'invalid'."""
        return (
            when(entry_date.isNull(), "invalid")
            .when(entry_date > self.target_day, "newer")
            .when(entry_date >= (self.first_day or self.target_day), "target")
            .otherwise("older")
        )


def parse_saved_listings(listing_pages: DataFrame, crawl: Crawl) -> DataFrame:
    """The first successful fetch of each listing, parsed."""
    return parse_saved_pages(
        listing_pages, partial(parse_listings, layout=crawl.layout)
    )


def get_dated_entries(listings: DataFrame, crawl: Crawl) -> DataFrame:
    """The entries that link to a post, with their ``entry_date`` and ``day_class``."""
    linked = explode_listing_entries(listings).filter(col("url").isNotNull())
    dated = linked.withColumn("entry_date", crawl.entry_date(col("list_date")))
    return dated.withColumn("day_class", crawl.day_class(col("entry_date")))


def flag_listings(listings: DataFrame, crawl: Crawl) -> DataFrame:
    """Add ``has_newer``, ``has_target`` and ``n_target``. A page's entries are in its row, so nothing is shuffled."""
    linked = F.filter("entries", lambda entry: entry["url"].isNotNull())
    classes = transform(
        transform(linked, lambda entry: crawl.entry_date(entry["list_date"])),
        crawl.day_class,
    )
    flags = {
        "has_newer": array_contains("classes", "newer"),
        "has_target": array_contains("classes", "target"),
        "n_target": (size("classes") - size(array_remove("classes", "target"))).cast(
            "long"
        ),
    }
    return listings.withColumn("classes", classes).withColumns(flags).drop("classes")


def with_stop_reasons(listings: DataFrame, crawl: Crawl) -> DataFrame:
    """Add why a crawl would not go on from each listing, or null if it would."""
    reason = (
        when(~col("has_newer") & ~col("has_target"), "no_recent_entry")
        .when(col("older_url").isNull(), "no_older_link")
        .when(~matches_domains(col("older_url"), crawl.domains), "off_domain")
    )
    return flag_listings(listings, crawl).select(
        *listings.columns, reason.alias("stop_reason")
    )


def walk_listings(start_urls: DataFrame, listings: DataFrame) -> DataFrame:
    """The ``(start_url, page_url, depth)`` visits of a crawl, given listings :func:`with_stop_reasons`."""
    links = listings.filter(col("stop_reason").isNull()).select(
        "page_url", col("older_url").alias("next_url")
    )
    return traverse_chains(start_urls.select("start_url").distinct(), links)


def with_visit_status(visits: DataFrame, listings: DataFrame) -> DataFrame:
    """Add whether each visited page was ``fetched``, and its ``stop_reason``."""
    saved = listings.select("page_url", lit(True).alias("fetched"), "stop_reason")
    return visits.join(saved, "page_url", "left").fillna({"fetched": False})


def filter_visited_listings(listings: DataFrame, visits: DataFrame) -> DataFrame:
    """The listings that some walk reaches."""
    return listings.join(visits.select("page_url").distinct(), "page_url", "left_semi")


def get_target_entries(listings: DataFrame, crawl: Crawl) -> DataFrame:
    """The entries of the wanted days that link to an allowed domain."""
    entries = get_dated_entries(listings, crawl)
    return entries.filter(
        (col("day_class") == "target") & matches_domains(col("url"), crawl.domains)
    )


def build_article_requests(entries: DataFrame) -> DataFrame:
    """One request per URL of the wanted entries, with the fields of the entry that was seen first."""
    first = min_by(struct(*REQUEST_FIELDS), struct("fetch_id", "pos"))
    requests = entries.groupBy("url").agg(
        first.alias("first"), count("*").alias("n_listings")
    )
    return requests.select("url", "first.*", "n_listings").withColumn(
        "list_date", trim_whitespace(col("list_date"))
    )


def with_date_text(articles: DataFrame) -> DataFrame:
    """Add an item's ``date_text``: the header's time or, if that is unreadable, the listing's date."""
    return articles.withColumn(
        "date_text", coalesce(col("header_time").cast("string"), "list_date")
    )


def assemble_items(
    requests: DataFrame, article_pages: DataFrame, crawl: Crawl
) -> DataFrame:
    """The item of each request whose page was saved, with the page's ``fetched_at``.

    First each request is given the id of its page, in a join of narrow rows that has one row for a URL on either
    side. That is written down, so that its size is known. Then just those pages are parsed, where they are read.
    """
    chosen = requests.join(get_saved_fetch_ids(article_pages), "url").select(
        "fetch_id", *REQUEST_FIELDS
    )
    articles = parse_selected_fetches(
        article_pages,
        materialize(chosen, "chosen"),
        partial(parse_articles, layout=crawl.layout),
    )
    return with_date_text(articles).select(*ITEM_COLUMNS, "fetched_at")


def _summarize_fetches(fetches: DataFrame) -> DataFrame:
    saved = col("html").isNotNull()
    return fetches.groupBy("url").agg(
        bool_or(saved).alias("saved"), count_if(~saved).alias("failed_fetches")
    )


def find_unfetched_urls(urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """The distinct URLs that have no saved page, with the number of ``failed_fetches`` of each."""
    outcomes = (
        urls.select("url").distinct().join(_summarize_fetches(fetches), "url", "left")
    )
    return (
        outcomes.fillna({"saved": False, "failed_fetches": 0})
        .filter(~col("saved"))
        .drop("saved")
    )


def frontier(
    visits: DataFrame,
    listings: DataFrame,
    listing_pages: DataFrame,
    article_pages: DataFrame,
    crawl: Crawl,
) -> DataFrame:
    """``(kind, url, failed_fetches)`` of the listings and articles that a crawl reaches but has not saved."""
    due_listings = find_unfetched_urls(
        visits.select(col("page_url").alias("url")), listing_pages
    )
    due_articles = find_unfetched_urls(
        get_target_entries(filter_visited_listings(listings, visits), crawl),
        article_pages,
    )
    return union_page_kinds(due_listings, due_articles)


def union_page_kinds(listing_rows: DataFrame, article_rows: DataFrame) -> DataFrame:
    """Rows about both kinds of page together, told apart by ``kind``."""
    return listing_rows.select(lit("listing").alias("kind"), "*").unionByName(
        article_rows.select(lit("article").alias("kind"), "*")
    )


def coverage(
    visits: DataFrame, listings: DataFrame, article_pages: DataFrame, crawl: Crawl
) -> DataFrame:
    """Per start URL: how many listings were read, why paging stopped, and how many wanted posts were saved."""
    # A walk that ends on a page from which it could go on has come back to a page it had seen.
    reason = when(~col("fetched"), "not_fetched").otherwise(
        coalesce("stop_reason", lit("loop"))
    )
    paging = (
        with_visit_status(visits, listings)
        .groupBy("start_url")
        .agg(
            count_if("fetched").alias("pages_read"),
            max_by(reason, "depth").alias("stop_reason"),
        )
    )
    wanted = (
        visits.join(get_target_entries(listings, crawl), "page_url")
        .select("start_url", "url")
        .distinct()
    )
    # A post pinned on every board is a hot key.
    outcomes = materialize(
        _summarize_fetches(article_pages).select("url", "saved"), "fetch_outcomes"
    )
    articles = (
        lookup(wanted, outcomes, "url", "start_url", "left")
        .groupBy("start_url")
        .agg(
            count("*").alias("articles_wanted"),
            count_if("saved").alias("articles_saved"),
        )
    )
    return paging.join(articles, "start_url", "left").fillna(
        {"articles_wanted": 0, "articles_saved": 0}
    )
