"""Ingest articles into the store from the crawler's item feed or its saved pages."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boardmood.concurrency import run_concurrently
from boardmood.functions.dates import subtract_days
from boardmood.operators import crawl as crawling
from boardmood.operators.crawl import Crawl
from boardmood.operators.items import (
    accepted_items,
    as_feed,
    merge_versions,
    recover_listing_dates,
    rejected_items,
    route_to_days,
)
from boardmood.operators.pages import PageLayout
from boardmood.operators.upserts import SEQUENCE_COLUMNS
from boardmood.schemas import ITEM_FEED, QUARANTINE
from boardmood.scratch import materialize, materialized
from boardmood.sources.editions import Publication
from boardmood.sources.item_log import append_new_items, read_items
from boardmood.sources.store import ArticleStore
from boardmood.sources.tables import read_table

T = TypeVar("T")


@dataclass(frozen=True)
class PageArchive:
    """Raw crawler output: the start URLs and every fetch of a listing or article page."""

    start_urls: DataFrame
    listing_pages: DataFrame
    article_pages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, archive_dir: str) -> "PageArchive":
        """Read the archive from a directory containing one Parquet table per field."""
        return cls(
            *(
                read_table(spark, archive_dir, name)
                for name in ("start_urls", "listing_pages", "article_pages")
            )
        )


def build_crawl_config(
    run_day: date,
    domains: tuple[str, ...],
    nearest_year: bool = False,
    layout: PageLayout = PageLayout(),
) -> Crawl:
    """Build the config for a scheduled crawl. It targets the day before ``run_day``, the latest complete day."""
    return Crawl(
        subtract_days(run_day, 1), domains, nearest_year=nearest_year, layout=layout
    )


def _quarantine_invalid_items(
    items: DataFrame, quarantine_path: str, process_valid: Callable[[DataFrame], T]
) -> T:
    """Quarantine invalid items while running ``process_valid`` on the valid ones, and return its result."""
    actions = lambda: process_valid(accepted_items(items)), lambda: append_new_items(
        rejected_items(items), quarantine_path
    )
    return run_concurrently(items.sparkSession, actions)[0]


def split_feed(items: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Idempotently append valid items to ``accepted_path``, and invalid ones with a reason to the quarantine."""
    _quarantine_invalid_items(
        items, quarantine_path, lambda valid: append_new_items(valid, accepted_path)
    )


def load_items(
    items: DataFrame, store: ArticleStore, quarantine_path: str
) -> list[date]:
    """Upsert a batch of feed items and return the days that changed. Invalid items never fail the batch."""
    return _quarantine_invalid_items(
        items,
        quarantine_path,
        lambda valid: store.upsert(merge_versions(route_to_days(valid))),
    )


def repair_quarantine(
    spark: SparkSession, quarantine_path: str, repaired_feed_path: str
) -> DataFrame:
    """Recover timestamps for quarantined items that have only a listing date, and write them as a loadable feed.

    The quarantine is not modified. Returns the recovery outcome of each item rejected for its timestamp.
    """
    outcomes = recover_listing_dates(read_items(spark, quarantine_path, QUARANTINE))
    repaired = outcomes.filter("recovered").withColumn(
        "date_text", col("created_at").cast("string")
    )
    append_new_items(repaired.select(*ITEM_FEED.names), repaired_feed_path)
    return outcomes


def replay_crawl(archive: PageArchive, config: Crawl) -> tuple[DataFrame, DataFrame]:
    """Return the crawl's visits and the parsed listings. The listings are materialized so they are parsed only once."""
    parsed_listings = crawling.parse_saved_listings(archive.listing_pages, config)
    listings = materialize(
        crawling.with_stop_reasons(parsed_listings, config), "listings"
    )
    return crawling.walk_listings(archive.start_urls, listings), listings


def publish_frontier(
    archive: PageArchive, config: Crawl, output_path: str
) -> DataFrame:
    """Replace the crawl frontier (the URLs still to be fetched), and return the published table."""
    visits, listings = replay_crawl(archive, config)
    pending_urls = crawling.frontier(
        visits, listings, archive.listing_pages, archive.article_pages, config
    )
    publication = Publication.at(pending_urls.sparkSession, output_path)
    publication.publish(pending_urls)
    return publication.read(pending_urls.schema)


def _load_pages(
    listings: DataFrame,
    article_pages: DataFrame,
    config: Crawl,
    store: ArticleStore,
    quarantine_path: str,
) -> list[date]:
    requests = crawling.build_article_requests(
        crawling.get_target_entries(listings, config)
    )

    def upsert(valid: DataFrame) -> list[date]:
        # Fetch ids order the items within this batch, but are not comparable with the feed's sequence numbers.
        return store.upsert(
            merge_versions(route_to_days(valid)).drop(*SEQUENCE_COLUMNS)
        )

    with materialized(
        as_feed(crawling.assemble_items(requests, article_pages, config)), "items"
    ) as items:
        return _quarantine_invalid_items(items, quarantine_path, upsert)


def ingest_crawl(
    archive: PageArchive, config: Crawl, store: ArticleStore, quarantine_path: str
) -> list[date]:
    """Run the daily ingest, loading articles from the listings the crawl reaches. Returns the days that changed."""
    visits, listings = replay_crawl(archive, config)
    return _load_pages(
        crawling.filter_visited_listings(listings, visits),
        archive.article_pages,
        config,
        store,
        quarantine_path,
    )


def backfill(
    listing_pages: DataFrame,
    article_pages: DataFrame,
    config: Crawl,
    store: ArticleStore,
    quarantine_path: str,
) -> list[date]:
    """Backfill a date range from all saved listings, including unreachable ones. Returns the days that changed."""
    return _load_pages(
        crawling.parse_saved_listings(listing_pages, config),
        article_pages,
        config,
        store,
        quarantine_path,
    )
