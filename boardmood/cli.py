"""Command-line interface with one subcommand per job. Options are derived from the job function's parameters."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boardmood import schemas
from boardmood.functions.text import SYSTEM_MARKERS, WORD_CHARACTERS, Cleaning
from boardmood.operators.crawl import Crawl
from boardmood.operators.pages import PageLayout, compute_layout_coverage
from boardmood.operators.reports import Request
from boardmood.operators.segmentation import Dictionary
from boardmood.plans import (
    analysis,
    comments,
    daily,
    dashboard,
    ingest,
    retention,
    training,
)
from boardmood.plans.analysis import Analyzer
from boardmood.session import build_session
from boardmood.sources.editions import Publication
from boardmood.sources.history import ArticleHistory
from boardmood.sources.models import load_model, load_segmenter
from boardmood.sources.store import ArticleTable, open_store
from boardmood.sources.tables import read_table, get_table_path
from boardmood.sources.word_files import load_dictionary, load_stop_words
from boardmood.streaming import articles as article_streams
from boardmood.streaming import dashboard as live
from boardmood.streaming.feeds import StreamRun, await_all, read_feed
from boardmood.streaming.monitor import TrendMonitor
from boardmood.streaming.pages import PageItems, start_item_stream

CLEANING_CONF_PREFIX = "spark.boardmood.cleaning."
LAYOUT_CONF_PREFIX = "spark.boardmood.layout."

DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
DATETIME_ARG = {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DD[THH:MM:SS]"}
FLAG_ARG = {"action": "store_true"}
OPTIONS = {
    "run_day": DATE_ARG | {"help": "the day on which the run is scheduled"},
    "first_day": DATE_ARG,
    "last_day": DATE_ARG,
    "held_out_from": DATE_ARG
    | {"help": "learn from the days before this one, and check on the rest"},
    "report_time": DATETIME_ARG
    | {"help": "the forum time from which ranges count back"},
    "range_days": {"type": int, "help": "how far back to look; all time if omitted"},
    "keyword": {"help": "a regular expression for titles"},
    "domains": {
        "nargs": "+",
        "help": "the domains, subdomains included, on which the crawl stays",
    },
    "nearest_year": FLAG_ARG
    | {"help": "read listing dates in the nearest year, not the target day's"},
    "archive": {
        "help": "folder with the Parquet tables start_urls, listing_pages and article_pages"
    },
    "name": {"help": "a function of boardmood.queries, such as terms.surging_terms"},
    "data_dir": {"help": "folder of the Parquet input tables"},
    "feed": {"help": "Parquet folder of incoming rows"},
    "store": {"help": "the article store: a catalog table's name, or a JDBC address"},
    "source": {"help": "the store to copy from"},
    "table": {"help": "name of the catalog table of analysed articles"},
    "history": {"help": "name of the catalog table of article revisions"},
    "seq": {"type": int, "help": "the number of a feed item"},
    "quarantine": {"help": "folder for rejected items"},
    "snapshot": {
        "help": "location of the CSV snapshot; a report also reads FILE.parquet or table:NAME"
    },
    "output": {"help": "where to publish the result"},
    "progress": {
        "help": "folder in which progress is saved, so that a stopped run can resume"
    },
    "labels": {"help": "Parquet table of hand labels"},
    "filters": {"help": "Parquet table of saved dashboard requests"},
    "dictionary": {"help": "file of 'word frequency' lines"},
    "stop_words": {"help": "file of one stop word per line"},
    "model": {
        "help": "cues:PARQUET, learned:FOLDER, onnx:FOLDER, transformers:NAME or python:MODULE:LOADER"
    },
    "segmenter": {
        "help": "longest, probable, jieba, learned:FOLDER or python:MODULE:LOADER"
    },
    "state_partitions": {
        "type": int,
        "help": "partitions of the term counts, fixed at the first start",
    },
    "byte_order_mark": FLAG_ARG
    | {"help": "mark the files as UTF-8, which spreadsheets need"},
    "sweep": FLAG_ARG
    | {"help": "also remove the older days that missed runs left behind"},
    "continuous": FLAG_ARG | {"help": "keep running; otherwise stop on catching up"},
}
# Small enough that a micro-batch is cheap to retry, large enough to keep the cluster busy.
FILES_PER_BATCH = 1000

COMMANDS: dict[str, Callable] = {}

log = logging.getLogger(__name__)


def command(job: Callable) -> Callable:
    """Register a function that takes ``spark`` followed by its options as a CLI command."""
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


def _load_cleaning_config(spark: SparkSession) -> Cleaning:
    markers = spark.conf.get(CLEANING_CONF_PREFIX + "markers", "|".join(SYSTEM_MARKERS))
    return Cleaning(
        tuple(markers.split("|")),
        spark.conf.get(CLEANING_CONF_PREFIX + "kept", WORD_CHARACTERS),
    )


def _load_page_layout(spark: SparkSession) -> PageLayout:
    defaults = PageLayout()._asdict().items()
    return PageLayout(
        *(
            type(value)(spark.conf.get(LAYOUT_CONF_PREFIX + field, str(value)))
            for field, value in defaults
        )
    )


def _fetches(spark: SparkSession, archive: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, archive, "listing_pages"), read_table(
        spark, archive, "article_pages"
    )


def _build_analyzer(
    spark: SparkSession, dictionary: str, model: str, segmenter: str
) -> Analyzer:
    word_dict = Dictionary(load_dictionary(spark, dictionary))
    return Analyzer(
        word_dict,
        load_model(spark, model, word_dict),
        load_segmenter(spark, segmenter),
        _load_cleaning_config(spark),
    )


def _read_feed_stream(spark: SparkSession, feed: str, schema: StructType) -> DataFrame:
    return read_feed(spark, feed, schema, FILES_PER_BATCH)


@command
def ingest_pages(
    spark, run_day, archive, domains, store, quarantine, nearest_year=False
):
    """Ingest posts from the page archive for the day before the run day."""
    crawl_config = ingest.build_crawl_config(
        run_day, tuple(domains), nearest_year, _load_page_layout(spark)
    )
    return ingest.ingest_crawl(
        ingest.PageArchive.read(spark, archive),
        crawl_config,
        open_store(spark, store),
        quarantine,
    )


@command
def backfill(spark, first_day, last_day, archive, domains, store, quarantine):
    """Backfill a date range from all archived pages."""
    crawl_config = Crawl(
        last_day, tuple(domains), first_day, layout=_load_page_layout(spark)
    )
    return ingest.backfill(
        *_fetches(spark, archive), crawl_config, open_store(spark, store), quarantine
    )


@command
def check_layout(spark, archive, output):
    """Publish per-field coverage across the archived pages to detect changes in the forum's markup."""
    Publication(spark, output).publish(
        compute_layout_coverage(*_fetches(spark, archive), _load_page_layout(spark))
    )


@command
def frontier(spark, run_day, archive, domains, output, nearest_year=False):
    """Publish the URLs that the crawler still has to fetch."""
    crawl_config = ingest.build_crawl_config(
        run_day, tuple(domains), nearest_year, _load_page_layout(spark)
    )
    return ingest.publish_frontier(
        ingest.PageArchive.read(spark, archive), crawl_config, output
    ).count()


@command
def load_items(spark, feed, store, quarantine):
    """Load the crawler's item feed."""
    return ingest.load_items(
        spark.read.schema(schemas.ITEM_FEED).parquet(feed),
        open_store(spark, store),
        quarantine,
    )


@command
def record_history(spark, feed, store, history):
    """Record the titles and vote badges that loading the feed would overwrite. Run this before load-items."""
    items_df = spark.read.schema(schemas.ITEM_FEED).parquet(feed)
    ArticleHistory(spark, history).record(items_df, open_store(spark, store).read())


@command
def earlier_states(spark, history, seq, output):
    """Publish each article's title and vote badge as of the given feed sequence number (inclusive)."""
    Publication(spark, output).publish(ArticleHistory(spark, history).states_at(seq))


@command
def copy_store(spark, source, store):
    """Upsert all articles from another store, e.g. to migrate from a database to a catalog table."""
    return open_store(spark, store).upsert(open_store(spark, source).read())


@command
def repair(spark, quarantine, output):
    """Recover quarantined items that only lack a full timestamp and write them as a loadable feed."""
    return (
        ingest.repair_quarantine(spark, quarantine, output).filter("recovered").count()
    )


@command
def analyze(
    spark,
    run_day,
    store,
    dictionary,
    model,
    snapshot,
    segmenter="longest",
    byte_order_mark=False,
):
    """Analyze the last seven days and replace the CSV snapshot."""
    analyzer = _build_analyzer(spark, dictionary, model, segmenter)
    article_store = open_store(spark, store)
    return analysis.analyze_window(
        article_store, run_day, analyzer, snapshot, byte_order_mark=byte_order_mark
    ).n_articles


@command
def analyze_new(spark, run_day, store, dictionary, model, table, segmenter="longest"):
    """Incrementally update the analyzed table, scoring only the articles missing from it."""
    analyzer = _build_analyzer(spark, dictionary, model, segmenter)
    analyzed_table = analysis.get_analyzed_table(spark, table)
    return analysis.analyze_window_incrementally(
        open_store(spark, store), run_day, analyzer, analyzed_table
    ).count()


@command
def reanalyze(spark, store, dictionary, model, table, segmenter="longest"):
    """Apply updated cleaning rules to the analyzed table, rescoring only the rows whose model input changed."""
    analyzer = _build_analyzer(spark, dictionary, model, segmenter)
    analyzed_table = analysis.get_analyzed_table(spark, table)
    return analysis.apply_cleaning_rules(
        open_store(spark, store), analyzer, analyzed_table
    ).count()


@command
def score_comments(spark, archive, domains, dictionary, model, output):
    """Score reader comments from the archived pages and publish them with a per-article summary."""
    scorer = load_model(
        spark,
        model,
        Dictionary(load_dictionary(spark, dictionary), schemas.COMMENT_KEY),
    )
    pages_df = read_table(spark, archive, "article_pages")
    return comments.score_comments(
        pages_df,
        tuple(domains),
        scorer,
        output,
        _load_page_layout(spark),
        _load_cleaning_config(spark),
    ).count()


@command
def report(
    spark, snapshot, report_time, stop_words, output, range_days=None, keyword=None
):
    """Publish the dashboard's five panels."""
    request = Request(report_time, range_days, keyword)
    return list(dashboard.build_dashboard(spark, snapshot, request, stop_words, output))


@command
def expire(spark, run_day, store, sweep=False):
    """Delete the day that fell out of the retention window from the store or the analyzed table."""
    return (retention.sweep_days if sweep else retention.expire_day)(
        open_store(spark, store), run_day
    )


@command
def compact(spark, store):
    """Compact a catalog table's pending changes into its daily partitions to speed up reads."""
    return ArticleTable(spark, store).compact()


@command
def leftovers(spark, output=None, table=None):
    """Print the folders that are safe to delete: superseded output versions and orphaned table files."""
    superseded_folders = Publication(spark, output).superseded() if output else []
    orphaned_folders = (
        ArticleTable(spark, table).table.unlisted_folders() if table else []
    )
    print(*superseded_folders, *orphaned_folders, sep="\n")
    return len(superseded_folders) + len(orphaned_folders)


@command
def daily_run(
    spark,
    run_day,
    archive,
    domains,
    store,
    dictionary,
    stop_words,
    model,
    output,
    segmenter="longest",
):
    """Ingest, analyze, report and expire. Quarantine, snapshot, panels and progress go under the output folder."""
    output_paths = (
        f"{output}/{name}" for name in ("quarantine", "snapshot", "panels", "progress")
    )
    locations = daily.Locations(archive, stop_words, store, *output_paths)
    analyzer = _build_analyzer(spark, dictionary, model, segmenter)
    return daily.run_day(
        spark, run_day, tuple(domains), analyzer, locations, _load_page_layout(spark)
    )


@command
def train(spark, store, labels, dictionary, held_out_from, output):
    """Train a sentiment model on hand-labeled articles, for use as learned:OUTPUT."""
    articles_df = open_store(spark, store).read()
    labels_df = spark.read.schema(schemas.ARTICLE_LABELS).parquet(labels)
    word_dict = Dictionary(load_dictionary(spark, dictionary))
    return training.train_on_hand_labels(
        articles_df, labels_df, word_dict, held_out_from, output
    ).recall


@command
def learn_words(spark, store, dictionary, output):
    """Learn out-of-vocabulary words from the stored articles, for use as learned:OUTPUT."""
    training.learn_words(
        open_store(spark, store).read(),
        Dictionary(load_dictionary(spark, dictionary)),
        output,
    )


@command
def stream_items(spark, feed, store, quarantine, progress, continuous=False):
    """Upsert feed items into a catalog table as they arrive."""
    items_df = _read_feed_stream(spark, feed, schemas.ITEM_FEED)
    stream_run = StreamRun(progress, continuous)
    article_streams.upsert_items(
        items_df, ArticleTable(spark, store), quarantine, stream_run
    ).awaitTermination()


@command
def stream_pages(spark, run_day, archive, domains, output, progress, continuous=False):
    """Build items for the day before the run day as pages arrive in the archive."""
    page_streams = (
        _read_feed_stream(
            spark, get_table_path(archive, f"{page_type}_pages"), schemas.PAGES
        )
        for page_type in ("listing", "article")
    )
    item_store = PageItems(
        spark,
        output,
        ingest.build_crawl_config(
            run_day, tuple(domains), layout=_load_page_layout(spark)
        ),
    )
    start_item_stream(
        *page_streams, item_store, StreamRun(progress, continuous)
    ).awaitTermination()


@command
def stream_analysis(
    spark,
    feed,
    dictionary,
    model,
    table,
    progress,
    segmenter="longest",
    continuous=False,
):
    """Analyze articles as they arrive."""
    articles_df = _read_feed_stream(spark, feed, schemas.ARTICLES)
    analyzer = _build_analyzer(spark, dictionary, model, segmenter)
    analyzed_table = analysis.get_analyzed_table(spark, table)
    stream_run = StreamRun(progress, continuous)
    article_streams.analyze_new_articles(
        articles_df, analyzer, analyzed_table, stream_run
    ).awaitTermination()


@command
def stream_dashboard(
    spark,
    feed,
    filters,
    stop_words,
    report_time,
    output,
    progress,
    continuous=False,
    state_partitions=None,
):
    """Stream updates of the trend, the KPIs for each saved request and the top terms to the output folder."""

    def build_sink_args(
        name: str, num_partitions: int | None = None
    ) -> tuple[Publication, StreamRun]:
        return Publication(spark, f"{output}/{name}"), StreamRun(
            f"{progress}/{name}", continuous, num_partitions
        )

    articles_df = dashboard.parse_token_lists(
        _read_feed_stream(spark, feed, schemas.REPORT_SNAPSHOT)
    )
    requests_df = spark.read.schema(schemas.REPORT_FILTERS).parquet(filters)
    await_all(
        live.start_trend_stream(articles_df, *build_sink_args("trend")),
        live.start_filter_kpis_stream(
            articles_df, requests_df, report_time, *build_sink_args("kpis")
        ),
        live.start_top_terms_stream(
            articles_df,
            load_stop_words(spark, stop_words),
            *build_sink_args("terms", state_partitions),
        ),
    )


@command
def stream_monitor(
    spark,
    feed,
    store,
    quarantine,
    dictionary,
    model,
    filters,
    report_time,
    output,
    progress,
    continuous=False,
):
    """Store and score feed items as they arrive, and update the trend for each saved request."""
    scorer = load_model(spark, model, Dictionary(load_dictionary(spark, dictionary)))
    requests_df = spark.read.schema(schemas.REPORT_FILTERS).parquet(filters)
    monitor = TrendMonitor(
        ArticleTable(spark, store),
        scorer,
        requests_df,
        report_time,
        output,
        _load_cleaning_config(spark),
    )
    items_df = _read_feed_stream(spark, feed, schemas.ITEM_FEED)
    stream_run = StreamRun(progress, continuous)
    monitor.start(items_df, quarantine, stream_run).awaitTermination()


@command
def query(spark, name, data_dir, output):
    """Publish the result of a predefined query as Parquet."""
    module_name, _, function_name = name.partition(".")
    query_fn = getattr(
        importlib.import_module(f"boardmood.queries.{module_name}"), function_name
    )
    Publication(spark, output).publish(query_fn(spark, data_dir))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per registered command."""
    parser = argparse.ArgumentParser(
        prog="boardmood", description="Forum sentiment analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            arg_kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                "--" + param.name.replace("_", "-"), **OPTIONS[param.name], **arg_kwargs
            )
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("boardmood").setLevel(logging.INFO)
    # Spark's default in-memory catalog does not persist tables across sessions.
    spark_conf = {"spark.sql.catalogImplementation": "hive"}
    spark = SparkSession.getActiveSession() or build_session(
        f"boardmood {name}", spark_conf
    )
    log.info("Finished %s: %s", name, COMMANDS[name](spark, **options))
