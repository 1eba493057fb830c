"""Dashboard metrics computed from analysed articles. Duplicate articles are not deduplicated."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    desc,
    explode,
    inline,
    isnan,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from boardmood.functions.filters import in_time_range, matches_keyword
from boardmood.functions.measures import (
    NEGATIVE,
    POSITIVE,
    safe_divide,
    has_label,
    net_sentiment,
    percent_text,
    sentiment_count_aggs,
    sum_aggs,
)
from boardmood.functions.posts import badge_votes, title_category
from boardmood.operators.ranking import top_k_per_group
from boardmood.schemas import ARTICLE_KEY

# Time ranges available in the dashboard, in days.
TIME_RANGES = {"all": None, "1d": 1, "7d": 7, "30d": 30}
DETAIL_ROW_LIMIT = 20
DETAIL_COLUMNS = ["created_at", "title", "sentiment_label", "sentiment_score"]
TREND_KEY = ["report_day", "sentiment_label"]


@dataclass(frozen=True)
class Request:
    """Dashboard query parameters: a lookback of ``range_days`` from ``report_time`` and a title keyword pattern."""

    report_time: datetime
    range_days: int | None = None
    keyword: str | None = None

    def keeps(self) -> Column:
        """Return a predicate for articles that match both the time range and the keyword."""
        in_range = in_time_range(col("created_at"), self.report_time, self.range_days)
        return in_range & matches_keyword(col("title"), self.keyword)


def with_report_day(articles: DataFrame) -> DataFrame:
    """Drop articles with a null ``created_at`` and add its date as ``report_day``."""
    return articles.filter(col("created_at").isNotNull()).withColumn(
        "report_day", to_date("created_at")
    )


def filter_labelled_with_day(articles: DataFrame) -> DataFrame:
    """Filter to articles with both a timestamp and a sentiment label, and add ``report_day``."""
    return with_report_day(articles).filter(col("sentiment_label").isNotNull())


def with_kpi_columns(counts: DataFrame) -> DataFrame:
    """Add percentages and their display strings, computed from ``n_total``, ``n_positive`` and ``n_negative``."""
    percentages = {
        "positive_pct": safe_divide(col("n_positive"), col("n_total")) * 100,
        "negative_pct": safe_divide(col("n_negative"), col("n_total")) * 100,
    }
    return counts.withColumns(percentages).withColumns(
        {
            "positive_text": percent_text(col("positive_pct")),
            "negative_text": concat(lit("-"), percent_text(col("negative_pct"))),
        }
    )


def kpis(articles: DataFrame) -> DataFrame:
    """Return the KPIs as a single row, with zeros for empty input."""
    return with_kpi_columns(articles.agg(*sentiment_count_aggs("n_total")))


def kpis_by_range(
    articles: DataFrame,
    report_time: datetime,
    ranges: Mapping[str, int | None] = TIME_RANGES,
) -> DataFrame:
    """Compute the KPIs for each named ``time_range`` in a single scan of the articles."""
    range_aggs = []
    for name, days in ranges.items():
        in_range = in_time_range(col("created_at"), report_time, days)
        range_aggs.append(
            struct(
                lit(name).alias("time_range"),
                count_if(in_range).alias("n_total"),
                count_if(in_range & has_label(POSITIVE)).alias("n_positive"),
                count_if(in_range & has_label(NEGATIVE)).alias("n_negative"),
            )
        )
    return with_kpi_columns(
        articles.agg(array(*range_aggs).alias("cards")).select(inline("cards"))
    )


def daily_trend(articles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count articles per day, label and any ``by`` columns. Missing dates are not filled."""
    return (
        filter_labelled_with_day(articles)
        .groupBy(*by, *TREND_KEY)
        .agg(count("*").alias("n_articles"))
    )


def label_shares(articles: DataFrame) -> DataFrame:
    """Return each label's article count and its ``share`` of all labelled articles."""
    labelled = articles.filter(col("sentiment_label").isNotNull())
    counts = labelled.groupBy("sentiment_label").agg(count("*").alias("n_articles"))
    return counts.withColumn(
        "share", col("n_articles") / counts.select(F.sum("n_articles")).scalar()
    )


def detail_rows(articles: DataFrame, n: int = DETAIL_ROW_LIMIT) -> DataFrame:
    """Return the first ``n`` articles in snapshot order, for spot checks."""
    return articles.select("row_id", *DETAIL_COLUMNS).orderBy("row_id").limit(n)


def newest_rows(articles: DataFrame, n: int = DETAIL_ROW_LIMIT) -> DataFrame:
    """Return the latest ``n`` articles by ``table_day``, then ``created_at``, for spot checks."""
    sort_order = desc("table_day"), desc("created_at"), asc("article_id")
    return articles.select(*ARTICLE_KEY, *DETAIL_COLUMNS).orderBy(*sort_order).limit(n)


def get_most_confident_articles(articles: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` articles by model confidence per day and ``side`` (positive or negative)."""
    score = col("sentiment_score")
    polarities = array(
        *(when(has_label(label), label) for label in (POSITIVE, NEGATIVE))
    )
    scored = with_report_day(articles).filter(score.isNotNull() & ~isnan(score))
    with_polarity = scored.withColumn("side", explode(polarities)).filter(
        col("side").isNotNull()
    )
    ranked = top_k_per_group(
        with_polarity,
        ["report_day", "side"],
        [score.desc(), asc("row_id")],
        n,
        "row_rank",
    )
    return ranked.select(
        "report_day", "side", "row_rank", "row_id", "title", "url", score
    )


def rolling_sentiment(articles: DataFrame, days: int = 7) -> DataFrame:
    """Compute trailing-window volume and net sentiment for every date from the first article to the last."""
    daily = (
        with_report_day(articles)
        .groupBy(col("report_day").alias("day"))
        .agg(*sentiment_count_aggs())
    )
    # Explode each day's counts into the windows that contain it, to avoid sorting the whole series in one task.
    exploded = daily.withColumn(
        "report_day", explode(sequence("day", date_add("day", days - 1)))
    )
    total_col, positive_col, negative_col = (
        f"{name}_{days}d" for name in ("total", "positive", "negative")
    )
    window_counts = exploded.groupBy("report_day").agg(
        F.sum(when(col("day") == col("report_day"), col("n_articles"))).alias(
            "n_articles"
        ),
        F.sum("n_articles").alias(total_col),
        F.sum("n_positive").alias(positive_col),
        F.sum("n_negative").alias(negative_col),
    )
    date_spine = articles.agg(
        sequence(to_date(F.min("created_at")), to_date(F.max("created_at"))).alias(
            "days"
        )
    )
    series = (
        date_spine.select(explode("days").alias("report_day"))
        .join(window_counts, "report_day", "left")
        .fillna(0)
    )
    return series.withColumn(
        f"net_{days}d",
        safe_divide(col(positive_col) - col(negative_col), col(total_col)),
    )


def author_sentiment(articles: DataFrame) -> DataFrame:
    """Aggregate volume, sentiment and activity per author."""
    daily = (
        articles.filter(col("author").isNotNull())
        .groupBy("author", to_date("created_at").alias("day"))
        .agg(*sentiment_count_aggs(), F.max("created_at").alias("latest"))
    )
    count_cols = ["n_articles", "n_positive", "n_negative"]
    return (
        daily.groupBy("author")
        .agg(
            *sum_aggs(*count_cols),
            count("day").alias("active_days"),
            F.max("latest").alias("last_posted_at"),
        )
        .select(
            "author",
            *count_cols,
            net_sentiment().alias("net_sentiment"),
            "active_days",
            "last_posted_at",
        )
    )


def category_sentiment(articles: DataFrame) -> DataFrame:
    """Aggregate volume and sentiment per bracketed title tag. Untagged articles have the category ''."""
    counts = articles.groupBy(title_category(col("title")).alias("category")).agg(
        *sentiment_count_aggs()
    )
    return counts.withColumn("net_sentiment", net_sentiment())


def votes_by_sentiment(articles: DataFrame) -> DataFrame:
    """Return the daily trend with net reader votes and the number of unparseable vote badges."""
    return (
        filter_labelled_with_day(articles)
        .withColumn("votes", badge_votes(col("push_count")))
        .groupBy(*TREND_KEY)
        .agg(
            count("*").alias("n_articles"),
            count_if(col("votes").isNull()).alias("n_unreadable"),
            coalesce(F.sum("votes"), lit(0)).alias("net_votes"),
        )
    )
