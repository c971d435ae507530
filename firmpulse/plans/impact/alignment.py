"""Join company news to stock symbols, and align calendar dates with adjacent trading days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, last, lit, struct

from firmpulse.operators.joins import lookup_join
from firmpulse.plans.news.coverage import find_dated_mentions
from firmpulse.plans.prices.regions import get_listings
from firmpulse.sources.scratch import materialize


def get_company_symbols(tracked: DataFrame) -> DataFrame:
    """Return the distinct tracked ``company_name`` and ``symbol`` pairs."""
    return get_listings(tracked, "company_name")


def join_company_symbols(news: DataFrame, tracked: DataFrame) -> DataFrame:
    """Join news to tracked symbols on company name, producing one row per news row and symbol."""
    return lookup_join(
        news, get_company_symbols(tracked), ["company_name"], costly=True
    )


def find_adjacent_bars(
    events: DataFrame, bars: DataFrame, bar_value: Column
) -> DataFrame:
    """For each distinct ``symbol`` and ``pub_date``, find the last bar ``before`` it and the first on or ``after`` it.

    This as-of join uses a union and window functions, so it needs no range condition, and each symbol
    has at most two rows per calendar day. ``bar_value`` is the expression to return from each matched bar.
    """
    event_rows = (
        events.select("symbol", "pub_date").distinct().withColumn("is_bar", lit(False))
    )
    bar_rows = bars.select(
        "symbol", col("trade_date").alias("pub_date"), bar_value.alias("bar")
    )
    running_window = Window.partitionBy("symbol").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    nearest_bar = last("bar", ignorenulls=True)
    return (
        event_rows.unionByName(
            bar_rows.withColumn("is_bar", lit(True)), allowMissingColumns=True
        )
        .withColumn(
            "before", nearest_bar.over(running_window.orderBy("pub_date", "is_bar"))
        )
        .withColumn(
            "after",
            nearest_bar.over(running_window.orderBy(desc("pub_date"), desc("is_bar"))),
        )
        .filter(~col("is_bar"))
        .select("symbol", "pub_date", "before", "after")
    )


def join_articles_to_prices(
    aliases: DataFrame, articles: DataFrame, tracked: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return each mention and symbol with the last price before the publication date and the first on or after it."""
    mentions = materialize(
        join_company_symbols(find_dated_mentions(aliases, articles), tracked)
    )
    prices = find_adjacent_bars(
        mentions, bars, struct("trade_date", col("price").cast("double").alias("price"))
    )
    return lookup_join(mentions, prices, ["symbol", "pub_date"]).select(
        "company_name",
        "article_id",
        "symbol",
        "pub_date",
        col("before.trade_date").alias("before_date"),
        col("before.price").alias("before_price"),
        col("after.trade_date").alias("after_date"),
        col("after.price").alias("after_price"),
        (col("after.price") / col("before.price") - 1).alias("price_change"),
    )
