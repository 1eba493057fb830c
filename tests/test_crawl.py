"""Compare the queries on archived pages with a page-by-page reference crawler in plain Python."""

import random
from collections import Counter
from datetime import date

import pytest

from boardmood.operators import chains
from boardmood.operators.crawl import Crawl
from boardmood.queries import analysis, analysis_sql, crawl, store, streams
from tests import brute_force as plain
from tests.odd_tables import (
    SITE,
    entry,
    fetches,
    listing,
    write_tables,
    write_random_archive,
)
from tests.support import assert_same_rows, run_duckdb_query, read_table_rows


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    return write_random_archive(tmp_path_factory.mktemp("tangled"), seed=0)


@pytest.fixture(scope="module", params=["sample", "odd", "empty", "tangled"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def archive(data_dir):
    return plain.Archive(data_dir)


def test_listing_entries(spark, data_dir, archive):
    expected = [
        row for fetch in archive.fetches["listing"] for row in plain.entries(fetch)
    ]
    assert_same_rows(crawl.extract_listing_entries(spark, data_dir), expected)


def test_older_links(spark, data_dir, archive):
    expected = [
        {
            "fetch_id": fetch["fetch_id"],
            "page_url": fetch["url"],
            "older_url": plain.older_url(fetch),
        }
        for fetch in archive.fetches["listing"]
    ]
    assert_same_rows(crawl.extract_older_links(spark, data_dir), expected)


def test_article_headers(spark, data_dir, archive):
    expected = [
        dict(
            fetch_id=fetch["fetch_id"],
            meta_values=plain.extract_header_values(fetch),
            header_time=plain.header_time(fetch),
        )
        for fetch in archive.fetches["article"]
    ]
    assert_same_rows(crawl.extract_article_headers(spark, data_dir), expected)


def test_article_bodies(spark, data_dir, archive):
    expected = [
        {
            "fetch_id": fetch["fetch_id"],
            "url": fetch["url"],
            "content": plain.body(fetch),
        }
        for fetch in archive.fetches["article"]
    ]
    assert_same_rows(crawl.extract_article_bodies(spark, data_dir), expected)


def test_entry_dates(spark, data_dir, archive):
    def find_nearest_date(row):
        candidates = filter(
            None, (plain.parse_listing_date(row, year) for year in (2025, 2026, 2027))
        )
        return min(
            candidates, key=lambda day: abs(day - plain.TARGET_DAY), default=None
        )

    expected = [
        {
            "fetch_id": row["fetch_id"],
            "pos": row["pos"],
            "entry_date": plain.parse_listing_date(row),
        }
        | {"day_class": plain.day_class(row), "nearest_date": find_nearest_date(row)}
        for fetch in archive.fetches["listing"]
        for row in plain.entries(fetch)
        if row["url"]
    ]
    assert_same_rows(crawl.date_listing_entries(spark, data_dir), expected)


def test_listing_flags(spark, data_dir, archive):
    class_counts = {
        url: Counter(map(plain.day_class, archive.linked_entries([url])))
        for url in archive.saved["listing"]
    }
    expected = [
        dict(
            page_url=url,
            has_newer=counts["newer"] > 0,
            has_target=counts["target"] > 0,
            n_target=counts["target"],
        )
        for url, counts in class_counts.items()
    ]
    assert_same_rows(crawl.listing_day_flags(spark, data_dir), expected)


def test_requests(spark, data_dir, archive):
    expected = list(archive.requests(archive.saved["listing"]).values())
    assert_same_rows(crawl.target_day_requests(spark, data_dir), expected)


@pytest.mark.parametrize("query", [crawl.assemble_items, streams.stream_page_items])
def test_items(spark, data_dir, archive, query):
    assert_same_rows(query(spark, data_dir), archive.items(archive.saved["listing"]))


def test_listing_chain_traversal(spark, data_dir, archive):
    expected = [
        {
            "start_url": start_url,
            "page_url": url,
            "depth": depth,
            "fetched": url in archive.saved["listing"],
        }
        for start_url in archive.starts
        for depth, url in enumerate(archive.walk(start_url)[0])
    ]
    assert_same_rows(crawl.walk_listing_chains(spark, data_dir), expected)


def test_frontier(spark, data_dir, archive):
    required_urls = {
        "listing": archive.reached(),
        "article": set(archive.requests(archive.reached())),
    }
    expected = [
        {
            "kind": kind,
            "url": url,
            "failed_fetches": sum(
                fetch["url"] == url for fetch in archive.fetches[kind]
            ),
        }
        for kind, urls in required_urls.items()
        for url in urls - archive.saved[kind].keys()
    ]
    assert_same_rows(crawl.crawl_frontier(spark, data_dir), expected)


def test_coverage(spark, data_dir, archive):
    expected = []
    for start_url in archive.starts:
        visited, stop_reason = archive.walk(start_url)
        requested_urls = archive.requests(visited).keys()
        expected.append(
            {
                "start_url": start_url,
                "pages_read": len(archive.saved["listing"].keys() & visited),
                "stop_reason": stop_reason,
            }
            | {
                "articles_wanted": len(requested_urls),
                "articles_saved": len(requested_urls & archive.saved["article"].keys()),
            }
        )
    assert_same_rows(crawl.crawl_coverage(spark, data_dir), expected)


def test_edge_case_archive_covers_every_stop_reason(odd_dir):
    archive = plain.Archive(odd_dir)
    stop_reasons = {archive.walk(start_url)[1] for start_url in archive.starts}
    assert stop_reasons == {
        "not_fetched",
        "no_recent_entry",
        "no_older_link",
        "off_domain",
        "loop",
    }


def test_daily_ingest(spark, data_dir, archive):
    expected = plain.apply_upserts(
        read_table_rows(data_dir, "daily_articles"), archive.items(archive.reached())
    )
    assert_same_rows(store.crawl_ingest_day(spark, data_dir), expected)


def test_backfill(spark, data_dir, archive):
    expected = plain.apply_upserts(
        [], archive.items(archive.saved["listing"], first_day=date(2026, 5, 28))
    )
    assert_same_rows(store.backfill_days_from_pages(spark, data_dir), expected)


def test_daily_run_reports_trend_after_ingest(spark, data_dir, archive, tmp_path):
    ingested_rows = plain.apply_upserts(
        read_table_rows(data_dir, "daily_articles"), archive.items(archive.reached())
    )
    cues = read_table_rows(data_dir, "sentiment_cues")
    ingested_dir = write_tables(
        tmp_path, daily_articles=ingested_rows, sentiment_cues=cues
    )
    assert_same_rows(
        analysis.daily_run(spark, data_dir),
        run_duckdb_query(ingested_dir, analysis_sql.WEEKLY_TREND),
    )


@pytest.mark.parametrize("is_small", [True, False])
def test_traverses_long_merging_and_cyclic_chains(spark, monkeypatch, is_small):
    monkeypatch.setattr(chains, "will_be_broadcast", lambda df: is_small)
    rng = random.Random(1)
    links = {f"line {i}": f"line {i + 1}" for i in range(1100)}
    links |= {f"ring {i}": f"ring {(i + 1) % 64}" for i in range(64)}
    links |= {f"web {i}": f"web {rng.randrange(310)}" for i in range(300)}
    links |= {f"spoke {i}": "ring 5" for i in range(700)} | {"self": "self"}
    start_urls = [
        "line 0",
        "line 1037",
        "line 1100",
        "ring 0",
        "spoke 3",
        "self",
        "alone",
    ]
    start_urls += [f"web {i}" for i in range(20)]
    expected = []
    for start_url in start_urls:
        depths, page_url = {}, start_url
        while page_url is not None and page_url not in depths:
            depths[page_url], page_url = len(depths), links.get(page_url)
        expected += [
            {"start_url": start_url, "page_url": page_url, "depth": depth}
            for page_url, depth in depths.items()
        ]
    visits_df = chains.traverse_chains(
        spark.createDataFrame(
            [(start_url,) for start_url in start_urls], "start_url string"
        ),
        spark.createDataFrame(list(links.items()), "page_url string, next_url string"),
    )
    assert_same_rows(visits_df, expected)


@pytest.mark.parametrize(
    ("settings", "wanted", "has_newer"),
    [
        ({}, {"jan"}, True),
        ({"nearest_year": True}, {"jan"}, False),
        ({"first_day": date(2026, 12, 31)}, {"dec", "jan"}, False),
    ],
)
def test_crawl_across_year_boundary(spark, tmp_path, settings, wanted, has_newer):
    page = listing(None, entry("dec.html", "12/31"), entry("jan.html", " 1/01"))
    data_dir = write_tables(
        tmp_path, listing_pages=fetches([(f"{SITE}/A/index.html", page)])
    )
    config = Crawl(date(2027, 1, 1), ("Forum.Example",), **settings)
    assert {
        row.article_id
        for row in crawl.target_day_requests(spark, data_dir, config).collect()
    } == wanted
    assert (
        crawl.listing_day_flags(spark, data_dir, config).first().has_newer is has_newer
    )
