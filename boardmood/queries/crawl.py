"""Queries on the archive of fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boardmood.functions.dates import parse_listing_date
from boardmood.operators import crawl as crawling
from boardmood.operators import pages
from boardmood.operators.crawl import Crawl
from boardmood.operators.sentiment import SentimentModel, build_cue_model
from boardmood.plans.comments import score_comments
from boardmood.plans.ingest import PageArchive, publish_frontier, replay_crawl
from boardmood.queries.inputs import CRAWL_CONFIG, DOMAINS
from boardmood.schemas import COMMENT_KEY
from boardmood.scratch import new_scratch_path
from boardmood.sources.tables import read_table, repartition_if_needed


def _fetches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "listing_pages"), read_table(
        spark, data_dir, "article_pages"
    )


def _parse_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_listings(
        repartition_if_needed(read_table(spark, data_dir, "listing_pages"))
    )


def _parse_all_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_articles(
        repartition_if_needed(read_table(spark, data_dir, "article_pages"))
    )


def saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fetches by page kind and URL, with fetch and failure counts, since a crawl processes each URL once."""
    return crawling.union_page_kinds(
        *map(pages.summarize_fetches, _fetches(spark, data_dir))
    )


def filter_allowed_domain(
    spark: SparkSession, data_dir: str, domains: tuple[str, ...] = DOMAINS
) -> DataFrame:
    """Return every fetched URL with its host and a flag for whether the host is in an allowed domain."""
    listing_pages, article_pages = _fetches(spark, data_dir)
    return pages.classify_hosts(listing_pages.union(article_pages), domains)


def extract_listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post per listing fetch, with its absolute URL, article ID and vote badge."""
    return pages.explode_listing_entries(_parse_all_listings(spark, data_dir)).drop(
        "page_url"
    )


def extract_older_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched listing's pagination link to the next older page."""
    return _parse_all_listings(spark, data_dir).drop("entries")


def extract_article_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched article's header values and the posting time parsed from them."""
    return _parse_all_articles(spark, data_dir).select(
        "fetch_id", "meta_values", "header_time"
    )


def extract_article_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched article's body text, excluding the header, reader comments and other nested markup."""
    return _parse_all_articles(spark, data_dir).select("fetch_id", "url", "content")


def page_layout_coverage(
    spark: SparkSession, data_dir: str, crawl: Crawl = CRAWL_CONFIG
) -> DataFrame:
    """Count the saved pages that contain each layout field. A drop indicates that the forum's markup has changed."""
    return pages.compute_layout_coverage(*_fetches(spark, data_dir), crawl.layout)


def date_listing_entries(
    spark: SparkSession, data_dir: str, crawl: Crawl = CRAWL_CONFIG
) -> DataFrame:
    """Return each linked entry's date, its class relative to the target day, and its date assuming the nearest year."""
    nearest_date = parse_listing_date(
        col("list_date"), crawl.target_day, nearest_year=True
    )
    entries = crawling.get_dated_entries(_parse_all_listings(spark, data_dir), crawl)
    return entries.select(
        "fetch_id", "pos", "entry_date", "day_class", nearest_date.alias("nearest_date")
    )


def listing_day_flags(
    spark: SparkSession, data_dir: str, crawl: Crawl = CRAWL_CONFIG
) -> DataFrame:
    """Flag saved listings with posts on or after the target day, which cause the crawler to keep paginating."""
    listings = crawling.parse_saved_listings(
        read_table(spark, data_dir, "listing_pages"), crawl
    )
    return crawling.flag_listings(listings, crawl).select(
        "page_url", "has_newer", "has_target", "n_target"
    )


def target_day_requests(
    spark: SparkSession, data_dir: str, crawl: Crawl = CRAWL_CONFIG
) -> DataFrame:
    """Return the deduplicated article requests for the target day, with their listing metadata."""
    listings = crawling.parse_saved_listings(
        read_table(spark, data_dir, "listing_pages"), crawl
    )
    return crawling.build_article_requests(crawling.get_target_entries(listings, crawl))


def assemble_items(
    spark: SparkSession, data_dir: str, crawl: Crawl = CRAWL_CONFIG
) -> DataFrame:
    """Join the target day's listing entries to their article pages. The resulting items are not yet validated."""
    requests = target_day_requests(spark, data_dir, crawl)
    return crawling.assemble_items(
        requests, read_table(spark, data_dir, "article_pages"), crawl
    ).drop("fetched_at")


def walk_listing_chains(
    spark: SparkSession, data_dir: str, crawl: Crawl = CRAWL_CONFIG
) -> DataFrame:
    """Return the listings that a crawl visits from each start URL, with their depth and fetch status."""
    visits, listings = replay_crawl(PageArchive.read(spark, data_dir), crawl)
    return crawling.with_visit_status(visits, listings).select(
        "start_url", "page_url", "depth", "fetched"
    )


def crawl_frontier(
    spark: SparkSession, data_dir: str, crawl: Crawl = CRAWL_CONFIG
) -> DataFrame:
    """Write the pending URLs of a stopped crawl for the crawler to fetch, and return them."""
    return publish_frontier(
        PageArchive.read(spark, data_dir), crawl, new_scratch_path(spark, "frontier")
    )


def crawl_coverage(
    spark: SparkSession, data_dir: str, crawl: Crawl = CRAWL_CONFIG
) -> DataFrame:
    """Summarize each board's crawl progress, stop reason and number of target-day posts saved."""
    archive = PageArchive.read(spark, data_dir)
    return crawling.coverage(
        *replay_crawl(archive, crawl), archive.article_pages, crawl
    )


def reader_comment_sentiment(
    spark: SparkSession,
    data_dir: str,
    domains: tuple[str, ...] = DOMAINS,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Score every comment on the saved pages and return each article's label with its aggregated comment sentiment."""
    model = model or build_cue_model(
        read_table(spark, data_dir, "sentiment_cues"), COMMENT_KEY
    )
    article_pages = read_table(spark, data_dir, "article_pages")
    return score_comments(
        article_pages, domains, model, new_scratch_path(spark, "comments")
    )
