"""Streaming jobs over corpus articles. The alias list and source blacklist are read when a job is created."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from firmpulse.functions.dates import floor_to_hours, hours_interval, seconds_between
from firmpulse.functions.numbers import exact_ratio
from firmpulse.operators.joins import sieved
from firmpulse.plans.news.mentions import TEXT_FIELDS, build_name_index
from firmpulse.plans.news.search import (
    NewsSearch,
    filter_eligible_articles,
    get_first_pages,
)
from firmpulse.sources.stored_tables import MergeTable, Step, month_partition
from firmpulse.streaming.deliveries import first_deliveries
from firmpulse.streaming.job import StreamJob, file_sink, table_sink

WINDOW_HOURS = 24
SLIDE_HOURS = 6
MAX_DELAY_HOURS = 72
SESSION_GAP_HOURS = 12


def latest_pages(
    articles: DataFrame,
    aliases: DataFrame,
    blacklist: DataFrame,
    search: NewsSearch,
    folder: str,
) -> StreamJob:
    """Maintain a page of the latest articles for each company.

    An article that drops off a page can never re-enter it, so the pages are the only state needed.
    """
    index = build_name_index(aliases)
    page_columns = ["article_id", "pub_date", "title", "published_at"]
    pages = MergeTable(
        articles.sparkSession,
        f"{folder}/pages",
        "company_name string, rank_no int, article_id bigint, pub_date date, title string, published_at timestamp_ntz",
        lambda found: get_first_pages(
            found.select("company_name", *page_columns).distinct(), search.page_size
        ),
    )

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        pages.merge(index.look_up(batch_df), load_id)

    candidates = index.candidates(
        filter_eligible_articles(articles, blacklist, search), TEXT_FIELDS, page_columns
    )
    writer = table_sink(candidates, pages, merge_batch)
    return StreamJob(
        folder, {"pages": writer}, lambda: pages.read().drop("published_at")
    )


def _mention_merge_sink(
    articles: DataFrame,
    aliases: DataFrame,
    table: MergeTable,
    transform: Step,
    max_disorder: str | None = None,
) -> DataStreamWriter:
    """Build a sink that applies ``transform`` to the mentions and merges each into ``table`` exactly once."""
    index = build_name_index(aliases)
    columns = ["article_id", "published_at", "ingested_at", "sentiment"]

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        table.merge(
            transform(
                index.look_up(batch_df).select("company_name", *columns).distinct()
            ),
            load_id,
        )

    # Match before deduplicating, so only narrow candidate rows reach the state store, without the article text.
    candidates = sieved(
        index.candidates(articles, TEXT_FIELDS, columns).select("phrase", *columns),
        index.entries,
        ["phrase"],
    )
    return table_sink(
        first_deliveries(
            candidates, ["article_id", "phrase"], _watermark_spec(max_disorder)
        ),
        table,
        merge_batch,
    )


def _watermark_spec(max_disorder: str | None) -> tuple[str, str] | None:
    return ("ingested_at", max_disorder) if max_disorder else None


def mention_windows(
    articles: DataFrame,
    aliases: DataFrame,
    folder: str,
    max_disorder: str | None = None,
) -> StreamJob:
    """Aggregate each company's mention count and sentiment over sliding windows of publication time.

    Articles that have no publication time or arrive more than :data:`MAX_DELAY_HOURS` late go to the
    ``set_aside`` table instead. Each micro-batch merges its partial sums, so no window state is kept open.

    Articles are deduplicated by id. If files arrive in ``ingested_at`` order to within ``max_disorder``
    (such as ``"2 days"``), ids are evicted after that watermark delay. Without it they are kept indefinitely.
    """
    windows = MergeTable(
        articles.sparkSession,
        f"{folder}/windows",
        """company_name string, window_start timestamp_ntz,
           n_articles bigint, n_scored bigint, sentiment_sum decimal(18,3)""",
        _aggregate_windows,
        partition=month_partition("window_start"),
    )
    is_on_time = coalesce(
        seconds_between("published_at", "ingested_at") <= MAX_DELAY_HOURS * 3600,
        lit(False),
    )
    quarantined_df = first_deliveries(
        articles.filter(~is_on_time), ["article_id"], _watermark_spec(max_disorder)
    )
    writers = {
        "windows": _mention_merge_sink(
            articles.filter(is_on_time),
            aliases,
            windows,
            _explode_sliding_windows,
            max_disorder,
        ),
        "set_aside": file_sink(quarantined_df, f"{folder}/set_aside"),
    }
    mean = exact_ratio("sentiment_sum", "n_scored").alias("mean_sentiment")
    return StreamJob(
        folder,
        writers,
        lambda: windows.read().select(
            "company_name", "window_start", "n_articles", mean
        ),
    )


def _explode_sliding_windows(found: DataFrame) -> DataFrame:
    window_offsets = explode(lit(list(range(0, WINDOW_HOURS, SLIDE_HOURS))))
    return found.withColumn("hours_back", window_offsets).select(
        "company_name",
        (
            floor_to_hours("published_at", SLIDE_HOURS) - hours_interval("hours_back")
        ).alias("window_start"),
        lit(1).alias("n_articles"),
        isnotnull("sentiment").cast("int").alias("n_scored"),
        col("sentiment").alias("sentiment_sum"),
    )


def _aggregate_windows(sums: DataFrame) -> DataFrame:
    agg_exprs = (
        F.sum(name).alias(name) for name in ("n_articles", "n_scored", "sentiment_sum")
    )
    return sums.groupBy("company_name", "window_start").agg(*agg_exprs)


def news_waves(
    articles: DataFrame,
    aliases: DataFrame,
    folder: str,
    quiet_hours: int = SESSION_GAP_HOURS,
) -> StreamJob:
    """Sessionize each company's mentions. A session ("wave") ends after a gap of more than ``quiet_hours``.

    Each mention starts as its own session, and sessions within the gap are merged. A late article
    can therefore still bridge two old sessions that a built-in session window would already have closed.
    """
    waves = MergeTable(
        articles.sparkSession,
        f"{folder}/waves",
        "company_name string, first_at timestamp_ntz, last_at timestamp_ntz, n_articles bigint, min_sentiment double",
        partial(merge_waves, quiet_hours=quiet_hours),
    )
    writer = _mention_merge_sink(
        articles.filter(isnotnull("published_at")),
        aliases,
        waves,
        _to_single_article_sessions,
    )
    return StreamJob(folder, {"waves": writer}, waves.read)


def _to_single_article_sessions(found: DataFrame) -> DataFrame:
    return found.select(
        "company_name",
        col("published_at").alias("first_at"),
        col("published_at").alias("last_at"),
        lit(1).alias("n_articles"),
        col("sentiment").cast("double").alias("min_sentiment"),
    )


def merge_waves(waves: DataFrame, quiet_hours: int) -> DataFrame:
    """Merge each company's sessions that overlap or are at most ``quiet_hours`` apart.

    Sessions that start in the same ``quiet_hours`` time bucket always merge. Pre-aggregating them
    limits skew: even the most mentioned company has only a few rows per day in the window function.
    """
    agg_exprs = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_articles").alias("n_articles"),
        F.min("min_sentiment").alias("min_sentiment"),
    )
    company_window = Window.partitionBy("company_name").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        company_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        waves.groupBy("company_name", floor_to_hours("first_at", quiet_hours))
        .agg(*agg_exprs)
        .withColumn(
            "starts_anew",
            col("first_at") > prev_max_end + hours_interval(lit(quiet_hours)),
        )
        .withColumn("wave_no", count_if("starts_anew").over(company_window))
        .groupBy("company_name", "wave_no")
        .agg(*agg_exprs)
        .drop("wave_no")
    )
