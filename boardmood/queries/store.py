"""Queries on the item feed and the article store, plus dry runs of the jobs that modify the store."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from boardmood.functions.dates import (
    WINDOW_DAYS,
    day_table_name,
    subtract_days,
    get_window_days,
)
from boardmood.operators.crawl import Crawl
from boardmood.operators.inventory import build_day_inventory
from boardmood.operators.items import (
    accepted_items,
    count_versions,
    merge_versions,
    rejected_items,
    rejections_by_day,
    route_to_days,
)
from boardmood.operators.upserts import build_change_log
from boardmood.plans import ingest, retention
from boardmood.queries import inputs
from boardmood.queries.inputs import DOMAINS, RUN_DAY
from boardmood.schemas import ARTICLE_KEY, QUARANTINE
from boardmood.scratch import materialize, new_scratch_path, new_scratch_table_name
from boardmood.sources.database import ArticleDatabase, in_process_database
from boardmood.sources.history import ArticleHistory
from boardmood.sources.item_log import append_new_items, read_items
from boardmood.sources.store import ArticleStore
from boardmood.sources.tables import read_table

DEFAULT_BACKFILL_CRAWL = Crawl(
    subtract_days(RUN_DAY, 1),
    DOMAINS,
    first_day=subtract_days(RUN_DAY, WINDOW_DAYS - 1),
)


def _read_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_to_days(accepted_items(read_table(spark, data_dir, "scraped_items")))


def validate_scraped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into accepted and quarantined outputs, then read both back to report each item's status."""
    accepted_path = new_scratch_path(spark, "accepted")
    quarantine_path = new_scratch_path(spark, "quarantine")
    ingest.split_feed(
        read_table(spark, data_dir, "scraped_items"), accepted_path, quarantine_path
    )
    items_df = read_items(spark, accepted_path, QUARANTINE).union(
        read_items(spark, quarantine_path, QUARANTINE)
    )
    return items_df.select(
        "seq", "article_id", col("reason").isNull().alias("accepted"), "reason"
    )


def feed_rejections_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejection counts and rates by scrape day and reason. A spike indicates a problem with the scraper."""
    return rejections_by_day(read_table(spark, data_dir, "scraped_items"))


def recover_listing_dated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined items that have only a listing date; return one row per item rejected for a bad timestamp."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    append_new_items(
        rejected_items(read_table(spark, data_dir, "scraped_items")), quarantine_path
    )
    results_df = ingest.repair_quarantine(
        spark, quarantine_path, new_scratch_path(spark, "repaired")
    )
    return results_df.select(
        "seq", "article_id", "date_text", "recovered", "created_at", "table_day"
    )


def merge_item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by article key, keeping the first version with the latest title and push count."""
    versions_df = _read_article_versions(spark, data_dir)
    return merge_versions(versions_df).join(
        count_versions(versions_df, ARTICLE_KEY, "n_versions"), ARTICLE_KEY
    )


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which articles an upsert of the feed would insert, update or leave unchanged."""
    return build_change_log(
        merge_versions(_read_article_versions(spark, data_dir)),
        read_table(spark, data_dir, "daily_articles"),
    )


def article_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each article's title and push count history from the store and the feed, then read it back."""
    history = ArticleHistory(spark, new_scratch_table_name(spark, "history"))
    history.record(
        read_table(spark, data_dir, "scraped_items"),
        read_table(spark, data_dir, "daily_articles"),
    )
    return history.read()


def write_daily_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an empty store and return the input item and stored row counts for each day."""
    versions_df = _read_article_versions(spark, data_dir)
    store = inputs.create_empty_store(spark)
    store.upsert(merge_versions(versions_df))
    count_exprs = count("*").alias("n_rows"), count_if(
        col("created_at").isNull()
    ).alias("n_undated")
    stored_counts_df = store.read().groupBy("table_day").agg(*count_exprs)
    daily_df = count_versions(versions_df, ["table_day"], "n_items").join(
        stored_counts_df, "table_day"
    )
    return daily_df.select(
        "table_day",
        day_table_name(col("table_day")).alias("table_name"),
        *daily_df.columns[1:]
    )


def load_scraped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item feed into a copy of the store and return all stored articles."""
    store = inputs.create_store_copy(spark, data_dir)
    ingest.load_items(
        read_table(spark, data_dir, "scraped_items"),
        store,
        new_scratch_path(spark, "quarantine"),
    )
    return store.read()


def crawl_ingest_day(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    domains: tuple[str, ...] = DOMAINS,
) -> DataFrame:
    """Ingest the day before ``run_day`` from the archived pages and return all stored articles."""
    store = inputs.create_store_copy(spark, data_dir)
    archive = ingest.PageArchive.read(spark, data_dir)
    ingest.ingest_crawl(
        archive,
        ingest.build_crawl_config(run_day, domains),
        store,
        new_scratch_path(spark, "quarantine"),
    )
    return store.read()


def backfill_days_from_pages(
    spark: SparkSession, data_dir: str, crawl: Crawl = DEFAULT_BACKFILL_CRAWL
) -> DataFrame:
    """Backfill an empty store from the archived pages, by default for the days in the window before the run day."""
    store = inputs.create_empty_store(spark)
    page_dfs = read_table(spark, data_dir, "listing_pages"), read_table(
        spark, data_dir, "article_pages"
    )
    ingest.backfill(*page_dfs, crawl, store, new_scratch_path(spark, "quarantine"))
    return store.read()


def day_table_inventory(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compare the analysis window with the stored days to reveal missed crawls and missed retention runs."""
    return build_day_inventory(read_table(spark, data_dir, "daily_articles"), run_day)


def read_recent_days(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the stored articles for ``run_day`` and the previous six days."""
    return inputs.create_store_copy(spark, data_dir).read(get_window_days(run_day))


def _run_retention_job(
    store: ArticleStore, job: Callable[[ArticleStore, date], list[date]], run_day: date
) -> DataFrame:
    def count_rows_by_day(alias: str) -> DataFrame:
        return store.read().groupBy("table_day").agg(count("*").alias(alias))

    before_df = materialize(count_rows_by_day("rows_before"), "day_sizes")
    dropped_days = job(store, run_day)
    counts_df = before_df.join(
        count_rows_by_day("rows_after"), "table_day", "left"
    ).fillna({"rows_after": 0})
    return counts_df.withColumn("dropped", col("table_day").isin(dropped_days))


def expire_old_day(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return daily row counts before and after dropping only the partition that just left the retention window."""
    return _run_retention_job(
        inputs.create_store_copy(spark, data_dir), retention.expire_day, run_day
    )


def sweep_expired_days(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return daily row counts before and after dropping all partitions older than the retention window."""
    return _run_retention_job(
        inputs.create_store_copy(spark, data_dir), retention.sweep_days, run_day
    )


def _run_with_populated_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None,
    action: Callable[[ArticleDatabase], DataFrame],
) -> DataFrame:
    if url is None:
        with in_process_database(spark) as in_process_url:
            return materialize(
                _run_with_populated_database(spark, data_dir, in_process_url, action),
                "database_rows",
            )
    database = ArticleDatabase(spark, url)
    database.upsert(read_table(spark, data_dir, "daily_articles"))
    return action(database)


def database_window_read(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, url: str | None = None
) -> DataFrame:
    """Upsert the stored articles into the database at ``url`` (in-process by default) and read the window's tables."""
    return _run_with_populated_database(
        spark, data_dir, url, lambda database: database.read(get_window_days(run_day))
    )


def database_daily_upsert(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Upsert the stored articles, then the feed, into the database at ``url`` (in-process by default); read all rows."""

    def load_feed(database: ArticleDatabase) -> DataFrame:
        ingest.load_items(
            read_table(spark, data_dir, "scraped_items"),
            database,
            new_scratch_path(spark, "quarantine"),
        )
        return database.read()

    return _run_with_populated_database(spark, data_dir, url, load_feed)


def database_expire_day(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, url: str | None = None
) -> DataFrame:
    """Like :func:`expire_old_day`, but drop the day's table from the database at ``url`` (in-process by default)."""
    return _run_with_populated_database(
        spark,
        data_dir,
        url,
        lambda database: _run_retention_job(database, retention.expire_day, run_day),
    )
