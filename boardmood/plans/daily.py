"""End-to-end daily pipeline: ingest, analyse, report and expire."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import SparkSession

from boardmood.files import exists, write_marker
from boardmood.operators.pages import PageLayout
from boardmood.operators.reports import Request
from boardmood.plans.analysis import Analyzer, analyze_window
from boardmood.plans.dashboard import build_dashboard
from boardmood.plans.ingest import PageArchive, build_crawl_config, ingest_crawl
from boardmood.plans.retention import expire_day
from boardmood.sources.store import open_store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Locations:
    """Input and output locations of a daily run. ``store`` is a table name or a JDBC URL; the rest are paths."""

    archive: str
    stop_words: str
    store: str
    quarantine: str
    snapshot: str
    panels: str
    progress: str


def run_day(
    spark: SparkSession,
    day: date,
    domains: tuple[str, ...],
    analyzer: Analyzer,
    at: Locations,
    layout: PageLayout = PageLayout(),
) -> list[str]:
    """Run, in order, the stages that have no completion marker for this day, and return their names.

    Stages are idempotent: one interrupted before writing its marker is rerun without losing or duplicating rows.
    """
    store = open_store(spark, at.store)
    unfiltered_request = Request(datetime.combine(day, time.min))
    stages = {
        "ingest": lambda: ingest_crawl(
            PageArchive.read(spark, at.archive),
            build_crawl_config(day, domains, layout=layout),
            store,
            at.quarantine,
        ),
        "analyze": lambda: analyze_window(store, day, analyzer, at.snapshot),
        "report": lambda: build_dashboard(
            spark, at.snapshot, unfiltered_request, at.stop_words, at.panels
        ),
        "expire": lambda: expire_day(store, day),
    }
    pending_stages = [
        name for name in stages if not exists(spark, f"{at.progress}/{day}/{name}")
    ]
    for name in pending_stages:
        log.info("Starting the %s stage for %s", name, day)
        stages[name]()
        write_marker(spark, f"{at.progress}/{day}/{name}")
    return pending_stages
