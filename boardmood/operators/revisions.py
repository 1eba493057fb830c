"""Tracks the history of each article's title and vote badge as numbered revisions (SCD Type 2).

Revisions use the ``OPENED_REVISIONS`` schema and are immutable: a revision's end is derived from the next one's start.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from boardmood.operators.hot_keys import lookup
from boardmood.schemas import ARTICLE_KEY, OPENED_REVISIONS, MUTABLE_COLUMNS
from boardmood.scratch import materialize

_RANGE_KEY = [*ARTICLE_KEY, "range"]


def build_initial_revisions(articles: DataFrame) -> DataFrame:
    """Build revision 1 for articles that were stored before any feed item was processed."""
    return articles.select(*ARTICLE_KEY, *MUTABLE_COLUMNS, lit(1).alias("number")).to(
        OPENED_REVISIONS
    )


def _get_unprocessed_items(routed_items: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return deduplicated items newer than their article's latest revision, with that revision as ``known``."""
    state = struct(*MUTABLE_COLUMNS).alias("state")
    items = routed_items.select(
        *ARTICLE_KEY, "seq", state, col("scraped_at").alias("seen_at")
    )
    latest = revisions.groupBy(*ARTICLE_KEY).agg(
        F.max(struct("number", "from_seq", state)).alias("known")
    )
    joined = lookup(items.distinct(), latest, ARTICLE_KEY, "seq", "left", like=items)
    return joined.filter("known.from_seq IS NULL OR seq > known.from_seq")


def _find_state_changes(items: DataFrame) -> DataFrame:
    """Return each article's first item and later state changes per ``range`` partition, numbered by ``place``.

    The feed can be heavily skewed towards one article, so a single task must not receive all of its items.
    Range partitioning by article key and ``seq`` spreads a hot key across as many tasks as needed.
    """
    partitioned = items.repartitionByRange(*ARTICLE_KEY, "seq").withColumn(
        "range", spark_partition_id()
    )
    seq_window = Window.partitionBy(*_RANGE_KEY).orderBy("seq")
    changes = partitioned.withColumn("before", lag("state").over(seq_window)).filter(
        "NOT state <=> before"
    )
    return materialize(
        changes.drop("before").withColumn("place", row_number().over(seq_window)),
        "state_runs",
    )


def build_next_revisions(routed_items: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the new revisions to append to ``revisions`` from accepted, routed items.

    Items are applied in ``seq`` order. An item creates a revision if it inserts an article or changes its title or
    badge, even back to an earlier value. Items older than the article's latest revision are skipped as replays.
    """
    runs = _find_state_changes(_get_unprocessed_items(routed_items, revisions))
    range_window = Window.partitionBy(*ARTICLE_KEY).orderBy("range")
    range_stats = runs.groupBy(*_RANGE_KEY, "known").agg(
        min_by("state", "seq").alias("first"),
        max_by("state", "seq").alias("last"),
        count("*").alias("n_runs"),
    )
    # A partition's first run is not a new revision if it continues the previous partition's final state.
    is_continuation = (
        col("first")
        .eqNullSafe(coalesce(lag("last").over(range_window), "known.state"))
        .cast("int")
    )
    prior_changes = F.sum(col("n_runs") - col("continued")).over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull("known.number") + zeroifnull(prior_changes) - col("continued")
    offsets = range_stats.withColumn("continued", is_continuation).select(
        *_RANGE_KEY, "continued", offset.alias("offset")
    )
    new_revisions = runs.join(offsets, _RANGE_KEY).filter("place > continued")
    revision_number = (col("offset") + col("place")).alias("number")
    return new_revisions.select(
        *ARTICLE_KEY,
        revision_number,
        "state.*",
        col("seq").alias("from_seq"),
        "seen_at"
    )


def with_revision_end(revisions: DataFrame) -> DataFrame:
    """Add ``to_seq``: the next revision's ``from_seq``, or null for an article's current revision."""
    next_revisions = revisions.select(
        *ARTICLE_KEY,
        (col("number") - 1).alias("number"),
        col("from_seq").alias("to_seq")
    )
    joined = revisions.join(
        next_revisions.filter("number > 0"), [*ARTICLE_KEY, "number"], "left"
    )
    revision_number = col("number").alias("revision")
    return joined.select(
        *ARTICLE_KEY, revision_number, *MUTABLE_COLUMNS, "from_seq", "to_seq", "seen_at"
    )


def states_at(revisions: DataFrame, seq: int) -> DataFrame:
    """Return each article's title and badge as of sequence number ``seq``, inclusive."""
    revisions_as_of = revisions.filter(
        col("from_seq").isNull() | (col("from_seq") <= seq)
    )
    latest = revisions_as_of.groupBy(*ARTICLE_KEY).agg(
        max_by(struct(*MUTABLE_COLUMNS), "number").alias("state")
    )
    return latest.select(*ARTICLE_KEY, "state.*")
