"""Streaming jobs over daily price bars, any of which may arrive late or be restated.

Each micro-batch is first merged into a table of the latest bar versions. Only the affected results
are then recomputed from that table, and the changes are written. All tables are partitioned by
trade month, and each batch reads only the partitions it needs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    sequence,
)

from firmpulse.functions.numbers import exact_ratio
from firmpulse.operators.joins import join_materialized, lookup_join
from firmpulse.plans.impact.alignment import join_company_symbols
from firmpulse.plans.news.mentions import TEXT_FIELDS, build_name_index
from firmpulse.plans.prices.bars import (
    bar_versions,
    symbol_date_window,
    newest_versions,
)
from firmpulse.sources.scratch import materialize
from firmpulse.sources.stored_tables import (
    UpsertTable,
    MergeTable,
    Step,
    month_partition,
    month_index,
    collect_partitions,
)
from firmpulse.streaming.job import StreamJob, table_sink

ALERT_PERCENT = 5
NEGATIVE_SENTIMENT_THRESHOLD = -0.5
FOLLOWING_DAYS = 3

_USUAL_GAP_DAYS = 10
_BAR_KEY = ["symbol", "trade_date"]
_WATCH_SCHEMA = """
    company_name string, article_id bigint, symbol string, trade_date date, pub_date date, sentiment double"""


def _latest_bars_table(spark: SparkSession, output_dir: str) -> MergeTable:
    schema = "symbol string, trade_date date, price decimal(18,4), fetched_at timestamp_ntz, bar_id bigint"
    return MergeTable(
        spark,
        f"{output_dir}/bars",
        schema,
        newest_versions,
        partition=month_partition("trade_date"),
    )


def detect_large_moves(bars: DataFrame, threshold_percent: int) -> DataFrame:
    """Return bars that moved at least ``threshold_percent`` from the previous price, using exact comparison."""
    price = col("price")
    previous_price = col("previous_price")
    return (
        bars.withColumn("previous_date", lag("trade_date").over(symbol_date_window()))
        .withColumn("previous_price", lag(price).over(symbol_date_window()))
        .filter(
            F.abs(price - previous_price) * 100 >= previous_price * threshold_percent
        )
        .select(
            *_BAR_KEY,
            price.cast("double"),
            "previous_date",
            previous_price.cast("double"),
            (exact_ratio(price, previous_price) - 1).alias("daily_return"),
        )
    )


def build_price_alerts_job(
    daily_bars: DataFrame, output_dir: str, threshold_percent: int = ALERT_PERCENT
) -> StreamJob:
    """Build a job that inserts, updates and deletes alerts for large price moves as bars change."""
    bars_table = _latest_bars_table(daily_bars.sparkSession, output_dir)
    alerts_table = UpsertTable(
        daily_bars.sparkSession,
        f"{output_dir}/alerts",
        "symbol string, trade_date date, price double, previous_date date, previous_price double, daily_return double",
        key=_BAR_KEY,
        partition=month_partition("trade_date"),
    )
    first_dates_table = MergeTable(
        daily_bars.sparkSession,
        f"{output_dir}/first_days",
        "symbol string, since date",
        _earliest_date_per_symbol,
    )

    def update_alerts(batch_df: DataFrame, load_id: str) -> None:
        bars_table.merge(batch_df, load_id)
        changed_symbols = materialize(
            _earliest_date_per_symbol(batch_df.withColumnRenamed("trade_date", "since"))
        )
        first_dates_table.merge(changed_symbols, load_id)
        start_date = changed_symbols.agg(F.min("since")).first()[0] or date.max
        filter_affected = _make_symbol_filter(
            changed_symbols, col("trade_date") >= col("since")
        )
        large_moves = detect_large_moves(
            _load_comparison_bars(
                bars_table, changed_symbols, start_date, first_dates_table.read()
            ),
            threshold_percent,
        )
        alerts_table.replace(
            filter_affected(large_moves),
            filter_affected,
            load_id,
            _month_partition_range(start_date, 0, date.max),
        )

    versions = bar_versions(daily_bars).drop("volume")
    return StreamJob(
        output_dir,
        {"alerts": table_sink(versions, alerts_table, update_alerts)},
        alerts_table.read,
    )


def _make_symbol_filter(symbols: DataFrame, condition: Column) -> Step:
    """Return a transform that keeps the rows of the given symbols that satisfy ``condition``."""
    return lambda df: df.join(symbols, "symbol").filter(condition).select(df.columns)


def _earliest_date_per_symbol(days: DataFrame) -> DataFrame:
    return days.groupBy("symbol").agg(F.min("since").alias("since"))


def _month_partition_range(
    start_date: date, lookback_days: int, end_date: date
) -> range:
    return range(
        month_index(date.fromordinal(max(1, start_date.toordinal() - lookback_days))),
        month_index(end_date) + 1,
    )


def _load_comparison_bars(
    bars_table: MergeTable,
    changed_symbols: DataFrame,
    start_date: date,
    first_dates: DataFrame,
) -> DataFrame:
    """Load each changed symbol's priced bars from its earliest change onward, plus at least the previous bar.

    The previous bar is almost always within a few days. Otherwise the lookback window grows
    exponentially until the bar is found or the symbol has no older history.
    """
    age_days = datediff("since", "trade_date")
    lookback_days = _USUAL_GAP_DAYS
    has_price = col("price") > 0
    loaded_bars = materialize(
        bars_table.read(
            _make_symbol_filter(changed_symbols, age_days <= lookback_days),
            _month_partition_range(start_date, lookback_days, date.max),
        ).filter(has_price)
    )
    pending_symbols = changed_symbols.join(
        first_dates.withColumnRenamed("since", "first_day"), "symbol"
    )
    while True:
        pending_symbols = pending_symbols.filter(
            datediff("since", "first_day") > lookback_days
        )
        pending_symbols = materialize(
            pending_symbols.join(
                _make_symbol_filter(changed_symbols, age_days > 0)(loaded_bars),
                "symbol",
                "left_anti",
            )
        )
        min_date, max_date = pending_symbols.agg(F.min("since"), F.max("since")).first()
        if min_date is None:
            return loaded_bars
        older_bars = bars_table.read(
            _make_symbol_filter(
                pending_symbols, age_days.between(lookback_days + 1, 8 * lookback_days)
            ),
            _month_partition_range(min_date, 8 * lookback_days, max_date),
        )
        loaded_bars = loaded_bars.union(materialize(older_bars.filter(has_price)))
        lookback_days = 8 * lookback_days


def build_negative_news_quotes_job(
    articles: DataFrame,
    daily_bars: DataFrame,
    aliases: DataFrame,
    tracked_symbols: DataFrame,
    output_dir: str,
) -> StreamJob:
    """Build a job that joins strongly negative mentions to bars from the publication date and following days.

    Both streams feed one query, so either side may arrive first. A stream-stream join would match each
    mention to every version of a bar; this joins only the latest version, for the dates in the batch.
    """
    spark = articles.sparkSession
    name_index = build_name_index(aliases)
    negative_articles = articles.filter(
        (col("sentiment") <= NEGATIVE_SENTIMENT_THRESHOLD) & isnotnull("pub_date")
    )
    candidates = name_index.candidates(
        negative_articles, TEXT_FIELDS, ["article_id", "pub_date", "sentiment"]
    )
    versions = bar_versions(daily_bars).drop("volume")

    bars_table = _latest_bars_table(spark, output_dir)
    trade_month = month_partition("trade_date")
    watch_days_table = MergeTable(
        spark,
        f"{output_dir}/watched_days",
        _WATCH_SCHEMA,
        DataFrame.distinct,
        partition=trade_month,
    )
    pairs_table = UpsertTable(
        spark,
        f"{output_dir}/pairs",
        f"{_WATCH_SCHEMA}, price double",
        ["company_name", "article_id", *_BAR_KEY],
        trade_month,
    )

    def update_pairs(batch_df: DataFrame, load_id: str) -> None:
        new_bars = batch_df.filter(isnotnull("bar_id")).select(versions.columns)
        mentions = name_index.look_up(
            batch_df.filter(isnull("bar_id")).select(candidates.columns)
        )
        new_watch_days = materialize(_explode_watch_days(mentions, tracked_symbols))
        bars_table.merge(new_bars, load_id)
        watch_days_table.merge(new_watch_days, load_id)
        changed_keys = materialize(
            new_bars.select(_BAR_KEY).union(new_watch_days.select(_BAR_KEY)).distinct()
        )
        partitions = collect_partitions(changed_keys, trade_month)
        affected_watch_days = materialize(
            watch_days_table.read(
                lambda df: join_materialized(df, changed_keys, _BAR_KEY), partitions
            )
        )
        affected_keys = materialize(affected_watch_days.select(_BAR_KEY).distinct())

        def filter_affected(df: DataFrame) -> DataFrame:
            return join_materialized(df, affected_keys, _BAR_KEY)

        prices = (
            bars_table.read(filter_affected, partitions)
            .filter(col("price") > 0)
            .select(*_BAR_KEY, col("price").cast("double"))
        )
        pairs_table.replace(
            lookup_join(affected_watch_days, prices, _BAR_KEY),
            filter_affected,
            load_id,
            partitions,
        )

    combined_stream = candidates.unionByName(versions, allowMissingColumns=True)
    return StreamJob(
        output_dir,
        {"pairs": table_sink(combined_stream, pairs_table, update_pairs)},
        pairs_table.read,
    )


def _explode_watch_days(mentions: DataFrame, tracked_symbols: DataFrame) -> DataFrame:
    """Return one row per mention, symbol and date, from publication through ``FOLLOWING_DAYS`` days later."""
    distinct_mentions = mentions.select(
        "company_name", "article_id", "pub_date", col("sentiment").cast("double")
    ).distinct()
    trade_date = explode(sequence("pub_date", date_add("pub_date", FOLLOWING_DAYS)))
    return join_company_symbols(distinct_mentions, tracked_symbols).withColumn(
        "trade_date", trade_date
    )
