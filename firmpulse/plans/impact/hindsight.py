"""Point-in-time price and news signals for backtesting without look-ahead bias.

Rather than recomputing each day's state from the full history, every bar and article is mapped to the date
range in which it applies, and those ranges are aggregated in a single pass over each symbol's calendar.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from firmpulse.functions.columns import array_literal
from firmpulse.functions.numbers import exact_ratio
from firmpulse.operators.joins import lookup_join
from firmpulse.operators.partitions import repartition_for_row_count
from firmpulse.operators.ranking import latest
from firmpulse.plans.impact.alignment import get_company_symbols
from firmpulse.plans.news.mentions import find_mentions
from firmpulse.plans.prices.bars import bar_versions
from firmpulse.sources.scratch import materialize


def compute_point_in_time_signals(
    tracked: DataFrame,
    daily_bars: DataFrame,
    aliases: DataFrame,
    eligible_articles: DataFrame,
    look_back_days: int,
) -> DataFrame:
    """Return the last price and recent news metrics for each company and symbol, as of each bar fetch date."""
    # Safe to collect: there is at most one row per calendar day.
    load_days = sorted(
        day
        for (day,) in daily_bars.select(col("fetched_at").cast("date"))
        .distinct()
        .collect()
    )
    as_of_date = explode(array_literal([day.isoformat() for day in load_days], "date"))
    last_day = max(load_days, default=date.min)
    company_symbols = get_company_symbols(tracked)
    symbols = company_symbols.select("symbol").distinct()
    n_calendar_rows = symbols.count() * len(load_days)
    calendar = repartition_for_row_count(symbols, n_calendar_rows, "symbol").withColumn(
        "as_of", as_of_date
    )
    prices = _known_prices(
        calendar, n_calendar_rows, bar_versions(daily_bars), last_day
    )
    # Force a sort-merge join: the planner estimates the news size before the explode and might broadcast it.
    news = _point_in_time_news(aliases, eligible_articles, look_back_days).hint("merge")
    return (
        lookup_join(company_symbols, prices, ["symbol"])
        .join(news, ["company_name", "as_of"], "left")
        .fillna({"n_articles": 0})
        .select(
            "company_name",
            "symbol",
            "as_of",
            "last_date",
            "last_price",
            "n_articles",
            "mean_sentiment",
        )
    )


def _days(first: Column, last: Column) -> Column:
    return explode(when(first <= last, sequence(first, last)))


def _known_prices(
    calendar: DataFrame, n_asked: int, versions: DataFrame, last_day: date
) -> DataFrame:
    """Return the latest priced bar known for each ``symbol`` and ``as_of`` date.

    A running maximum lets later versions of a bar supersede earlier ones. It cannot handle a version that
    is later withdrawn by an unpriced one, so only those are exploded to one row per day of validity.
    """
    known_on = greatest("trade_date", col("fetched_at").cast("date"))
    daily_versions = versions.withColumn("known_on", known_on)
    daily_versions = latest(
        daily_versions, ["symbol", "trade_date", "known_on"], ["fetched_at", "bar_id"]
    )
    is_priced = coalesce(col("price") > 0, lit(False))
    forward_window = Window.partitionBy("symbol", "trade_date").orderBy(
        desc("known_on")
    )
    bars = daily_versions.withColumn(
        "withdrawn_on", F.min(when(~is_priced, col("known_on"))).over(forward_window)
    )

    never_withdrawn = isnull("withdrawn_on")
    bar = struct("trade_date", "known_on", "price")
    end_date = when(never_withdrawn, col("known_on")).otherwise(
        least(date_sub("withdrawn_on", 1), lit(last_day))
    )
    events = bars.filter(is_priced).select(
        "symbol",
        _days(col("known_on"), end_date).alias("as_of"),
        when(never_withdrawn, bar).alias("lasting"),
        when(~never_withdrawn, bar).alias("passing"),
    )
    timeline = events.unionByName(
        calendar.withColumn("is_asked", lit(True)), allowMissingColumns=True
    )
    timeline = repartition_for_row_count(timeline, n_asked + versions.count(), "symbol")
    timeline = timeline.groupBy("symbol", "as_of").agg(
        *(F.max(c).alias(c) for c in ("lasting", "passing", "is_asked"))
    )
    latest_bar = greatest(
        F.max("lasting").over(Window.partitionBy("symbol").orderBy("as_of")), "passing"
    )
    output_columns = col("newest.trade_date").alias("last_date"), col(
        "newest.price"
    ).cast("double").alias("last_price")
    return (
        timeline.withColumn("newest", latest_bar)
        .filter("is_asked")
        .select("symbol", "as_of", *output_columns)
    )


def _point_in_time_news(
    aliases: DataFrame, articles: DataFrame, look_back_days: int
) -> DataFrame:
    """Return the article count and mean sentiment for each company and ``as_of`` date.

    An article counts from the day it is known until it leaves the look-back window. Articles are
    pre-aggregated before being exploded over those dates.
    """
    dated_articles = articles.withColumn(
        "known_on", greatest("pub_date", col("ingested_at").cast("date"))
    )
    mentions = find_mentions(
        aliases, dated_articles, ["pub_date", "known_on", "sentiment"]
    )
    daily_totals = mentions.groupBy("company_name", "pub_date", "known_on").agg(
        count("*").alias("n"),
        count("sentiment").alias("n_scored"),
        F.sum("sentiment").alias("total"),
    )
    daily_totals = materialize(daily_totals)
    return (
        repartition_for_row_count(
            daily_totals, daily_totals.count() * (look_back_days + 1), "company_name"
        )
        .withColumn(
            "as_of", _days(col("known_on"), date_add("pub_date", look_back_days))
        )
        .groupBy("company_name", "as_of")
        .agg(
            F.sum("n").alias("n_articles"),
            exact_ratio(F.sum("total"), F.sum("n_scored")).alias("mean_sentiment"),
        )
    )
