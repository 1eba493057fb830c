"""Verify that every query expressible in SQL returns the same rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from boardmood.queries import (
    analysis,
    analysis_sql,
    common_sql,
    crawl,
    crawl_sql,
    pages_sql,
    reports,
    reports_sql,
    store,
    store_sql,
    streams,
    terms,
    terms_sql,
    text,
    text_sql,
)
from tests.support import assert_same_rows, rows_of, run_duckdb_query

REFERENCE_SQL_BY_QUERY = {
    crawl.saved_pages: crawl_sql.SAVED_PAGES,
    crawl.filter_allowed_domain: crawl_sql.URL_HOSTS,
    crawl.extract_listing_entries: pages_sql.LISTING_ENTRIES,
    crawl.extract_older_links: pages_sql.OLDER_LINKS,
    crawl.extract_article_headers: pages_sql.ARTICLE_HEADERS,
    crawl.extract_article_bodies: pages_sql.ARTICLE_BODIES,
    crawl.page_layout_coverage: pages_sql.LAYOUT_COVERAGE,
    crawl.target_day_requests: pages_sql.TARGET_DAY_REQUESTS,
    crawl.assemble_items: pages_sql.ASSEMBLED_ITEMS,
    crawl.reader_comment_sentiment: pages_sql.READER_REACTIONS,
    store.validate_scraped_items: store_sql.ITEM_VALIDATION_RESULTS,
    store.feed_rejections_by_day: store_sql.REJECTIONS_BY_DAY,
    store.recover_listing_dated_items: store_sql.RECOVERED_ITEMS,
    store.merge_item_versions: store_sql.MERGED_VERSIONS,
    store.upsert_change_log: store_sql.CHANGE_LOG,
    store.article_revision_history: store_sql.REVISION_HISTORY,
    store.write_daily_tables: store_sql.FIRST_LOAD_BY_DAY,
    store.load_scraped_items: store_sql.STORE_AFTER_LOAD,
    store.day_table_inventory: store_sql.DAY_INVENTORY,
    store.read_recent_days: store_sql.RECENT_ARTICLES,
    store.expire_old_day: store_sql.PARTITION_COUNTS_AFTER_EXPIRY,
    store.sweep_expired_days: store_sql.PARTITION_COUNTS_AFTER_SWEEP,
    store.database_window_read: store_sql.RECENT_ARTICLES,
    store.database_daily_upsert: store_sql.STORE_AFTER_LOAD,
    store.database_expire_day: store_sql.PARTITION_COUNTS_AFTER_EXPIRY,
    text.strip_signatures: text_sql.BODIES_AND_SIGNATURES,
    text.clean_article_text: text_sql.CLEAN_ARTICLES,
    text.cleaning_effect_by_day: text_sql.CLEANING_STATS,
    text.tokenize_articles: text_sql.ARTICLE_TOKENS,
    text.dictionary_candidates: text_sql.DICTIONARY_CANDIDATES,
    text.store_top_terms_by_day: text_sql.TOP_TERMS_BY_DAY,
    text.load_dictionary: text_sql.DICTIONARY,
    text.load_stop_words: common_sql.STOP_WORDS,
    analysis.score_sentiment: analysis_sql.ARTICLE_SENTIMENT,
    analysis.weekly_sentiment_trend: analysis_sql.WEEKLY_TREND,
    analysis.preview_scores: analysis_sql.SCORE_PREVIEW,
    analysis.evaluate_sentiment_model: analysis_sql.CONFUSION_TABLE,
    analysis.analyze_recent_articles: analysis_sql.ANALYZED_WINDOW,
    analysis.snapshot_csv_round_trip: analysis_sql.RELOADED_SNAPSHOT,
    analysis.analyze_new_articles_only: analysis_sql.ANALYZED_WINDOW_AFTER_LOAD,
    analysis.reanalyze_after_rule_change: analysis_sql.ANALYZED_UNDER_REVISED_RULES,
    reports.search_titles: reports_sql.TITLE_MATCHES,
    reports.sentiment_kpis: reports_sql.KPIS_BY_RANGE,
    reports.daily_sentiment_trend: reports_sql.DAILY_TREND,
    reports.sentiment_shares: reports_sql.LABEL_SHARES,
    reports.most_confident_articles: reports_sql.TOP_CONFIDENCE_ARTICLES,
    reports.rolling_sentiment: reports_sql.ROLLING_SENTIMENT,
    reports.author_sentiment: reports_sql.AUTHOR_SENTIMENT,
    reports.category_sentiment: reports_sql.CATEGORY_SENTIMENT,
    reports.votes_by_sentiment: reports_sql.VOTES_BY_SENTIMENT,
    reports.filter_kpis: reports_sql.KPIS_PER_FILTER,
    reports.filter_trends: reports_sql.TREND_PER_FILTER,
    reports.filter_detail_rows: reports_sql.DETAIL_ROWS_PER_FILTER,
    reports.dashboard_report: reports_sql.DASHBOARD_PANELS,
    reports.analyzed_table_report: reports_sql.ANALYZED_TABLE_PANELS,
    terms.term_frequencies: terms_sql.TERM_FREQUENCIES,
    terms.top_terms: terms_sql.TOP_TERMS,
    terms.fold_term_variants: terms_sql.NORMALIZED_TERMS,
    terms.term_collocations: terms_sql.COLLOCATIONS,
    terms.word_cloud_terms: terms_sql.WORD_CLOUD,
    terms.surging_terms: terms_sql.TRENDING_TERMS,
    terms.term_sentiment: terms_sql.TERM_SENTIMENT,
    terms.filter_top_terms: terms_sql.TOP_TERMS_PER_FILTER,
    terms.filter_word_clouds: terms_sql.WORD_CLOUD_PER_FILTER,
    streams.stream_item_upserts: store_sql.STORE_AFTER_LOAD,
    streams.stream_analyze_articles: analysis_sql.ANALYZED_STORE,
    streams.stream_live_trend: reports_sql.DAILY_TREND,
    streams.stream_filter_kpis: reports_sql.KPIS_PER_FILTER,
    streams.stream_top_terms: terms_sql.TOP_TERMS,
    streams.stream_live_monitor: analysis_sql.TREND_PER_FILTER_AFTER_LOAD,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each selected query to a future of its rows. Small queries mostly wait on Spark, so run them concurrently."""
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as executor:
        return {
            query: executor.submit(
                lambda query_fn: rows_of(query_fn(spark, data_dir)), query
            )
            for query in selected_queries
        }


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(results, data_dir, query):
    assert_same_rows(
        results[query].result(),
        run_duckdb_query(data_dir, REFERENCE_SQL_BY_QUERY[query]),
    )
