"""Builds items incrementally from streams of listing and article pages that may arrive out of order.

A stream-stream join is not enough. Fetches are deduplicated by lowest ``fetch_id`` per URL, not by arrival order,
so a late listing can update or retract existing items. Instead, each page is parsed once into tables that also
retain unmatched pages, and each micro-batch rebuilds only the affected items. Their fetches are selected using
ids and URLs alone, and bodies are read only from the batch partitions that contain those fetches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from boardmood.concurrency import run_concurrently
from boardmood.operators import crawl as crawling
from boardmood.operators.crawl import ITEM_COLUMNS, REQUEST_FIELDS, Crawl
from boardmood.operators.hot_keys import lookup
from boardmood.operators.pages import (
    deduplicate_fetches,
    parse_articles,
    parse_saved_pages,
    filter_successful_fetches,
)
from boardmood.schemas import BIGINT, LOCAL_TIME, STRING, record
from boardmood.scratch import materialized
from boardmood.sources.tables import read_parquet_if_exists
from boardmood.streaming.feeds import StreamRun

TABLE_SCHEMAS = {
    # The target entries of each fetched listing, plus a marker row with a null url for the fetch itself.
    "entries": record(
        fetch_id=BIGINT,
        page_url=STRING,
        pos=BIGINT,
        **dict.fromkeys(["url", *REQUEST_FIELDS], STRING),
    ),
    "articles": record(
        fetch_id=BIGINT, url=STRING, header_time=LOCAL_TIME, content=STRING
    ),
    # Item versions by batch. A row with a null fetch_id is a tombstone: the URL has no item.
    "items": record(**dict.fromkeys(ITEM_COLUMNS, STRING) | {"fetch_id": BIGINT}),
}


class PageItems:
    """Stores the item table and the parsed pages it is derived from in one folder.

    All three tables are append-only and reads resolve duplicates with a min or max, so replaying a batch is
    idempotent. Each folder must be used with a single crawl and a single stream checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, crawl: Crawl):
        self.spark = spark
        self.folder = folder
        self.crawl = crawl

    def read(self) -> DataFrame:
        """Return the latest item for each URL, excluding tombstones."""
        latest = (
            self._read("items")
            .groupBy("url")
            .agg(max_by(struct(*ITEM_COLUMNS), "batch").alias("item"))
        )
        return latest.select("item.*").filter(col("fetch_id").isNotNull())

    def add_pages(self, fetches: DataFrame, batch_id: int) -> None:
        """Ingest a batch of listing and article fetches, distinguished by ``kind``, and update the affected items."""
        listings, articles = (
            filter_successful_fetches(fetches).filter(col("kind") == kind)
            for kind in ("listing", "article")
        )
        entries = crawling.get_target_entries(
            crawling.parse_saved_listings(listings, self.crawl), self.crawl
        )
        entries = entries.unionByName(
            listings.selectExpr("fetch_id", "url AS page_url"), allowMissingColumns=True
        )
        bodies = parse_saved_pages(
            articles, partial(parse_articles, layout=self.crawl.layout)
        )
        append_tasks = lambda: self._append(
            "entries", entries, batch_id
        ), lambda: self._append("articles", bodies, batch_id)
        run_concurrently(self.spark, append_tasks)
        with (
            materialized(
                self._urls_concerned(batch_id), "concerned_urls"
            ) as affected_urls,
            materialized(
                self._winning_fetches(affected_urls), "winning_fetches"
            ) as selected_fetches,
        ):
            self._append(
                "items",
                affected_urls.join(self._items_of(selected_fetches), "url", "left"),
                batch_id,
            )

    def _urls_concerned(self, batch_id: int) -> DataFrame:
        """Return the batch's article URLs, plus the URLs found in any fetch of the batch's listing pages."""
        entries = self._read("entries")
        in_batch = col("batch") == batch_id
        affected_entries = entries.join(
            entries.filter(in_batch).select("page_url").distinct(),
            "page_url",
            "left_semi",
        )
        return (
            affected_entries.select("url")
            .dropna()
            .union(self._read("articles").filter(in_batch).select("url"))
            .distinct()
        )

    def _winning_fetches(self, urls: DataFrame) -> DataFrame:
        """Return the article request for each URL that has an item, with the ``fetch_id`` and ``batch`` of its body."""
        entries = self._read("entries")
        matched_entries = lookup(entries, urls, "url", "fetch_id", "left_semi")
        listing_fetches = entries.filter(col("url").isNull()).join(
            matched_entries.select("page_url").distinct(), "page_url"
        )
        first_fetches = listing_fetches.groupBy("page_url").agg(
            F.min("fetch_id").alias("fetch_id")
        )
        requests = crawling.build_article_requests(
            matched_entries.join(first_fetches, "fetch_id", "left_semi")
        )
        article_fetches = self._read("articles").select("url", "fetch_id", "batch")
        return requests.join(
            deduplicate_fetches(
                lookup(article_fetches, urls, "url", "fetch_id", "left_semi")
            ),
            "url",
        )

    def _items_of(self, selected_fetches: DataFrame) -> DataFrame:
        batch_ids = [
            batch_id
            for (batch_id,) in selected_fetches.select("batch").distinct().collect()
        ]
        bodies = self._read("articles").filter(col("batch").isin(batch_ids)).drop("url")
        return crawling.with_date_text(
            selected_fetches.join(bodies, ["batch", "fetch_id"])
        )

    def _read(self, table: str) -> DataFrame:
        return read_parquet_if_exists(
            self.spark,
            f"{self.folder}/{table}",
            record(TABLE_SCHEMAS[table], batch=BIGINT),
        )

    def _append(self, table: str, df: DataFrame, batch_id: int) -> None:
        batch_df = df.to(TABLE_SCHEMAS[table]).withColumn(
            "batch", lit(batch_id).cast("long")
        )
        batch_df.write.parquet(
            f"{self.folder}/{table}", mode="append", partitionBy="batch"
        )


def start_item_stream(
    listing_pages: DataFrame,
    article_pages: DataFrame,
    item_store: PageItems,
    run: StreamRun,
) -> StreamingQuery:
    """Start a streaming query that updates the item table from listing and article fetches."""
    return run.start(
        crawling.union_page_kinds(listing_pages, article_pages), item_store.add_pages
    )
