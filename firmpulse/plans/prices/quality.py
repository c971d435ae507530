"""Data quality checks for the price history: restatements, outliers and gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    element_at,
    explode,
    get,
    isnull,
    lead,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from firmpulse.functions.numbers import PRICE_SCALE, PRICE_TYPE, to_micro_units
from firmpulse.operators.joins import lookup_join
from firmpulse.operators.ordering import add_row_position
from firmpulse.operators.partitions import evaluate_once
from firmpulse.plans.prices.bars import symbol_date_window
from firmpulse.sources.scratch import materialize


def find_restatements(versions: DataFrame) -> DataFrame:
    """Return each bar version whose price or volume differs from the previous version.

    Most bars never change, so an aggregation first finds those that do, and only their versions are sorted.
    """
    key_cols = ["symbol", "trade_date"]
    value_cols = ["price", "volume"]

    def has_changed(col_name: str) -> Column:
        return (F.min(col_name) < F.max(col_name)) | count(col_name).between(
            1, count("*") - 1
        )

    restated_days = (
        versions.groupBy(key_cols)
        .agg((has_changed("price") | has_changed("volume")).alias("varies"))
        .filter("varies")
    )
    candidates = lookup_join(
        versions, restated_days.select(key_cols), key_cols
    ).distinct()
    return (
        add_row_position(
            candidates, key_cols, ["fetched_at", "bar_id"], neighbours=value_cols
        )
        .filter(col("previous") != struct(*value_cols))
        .select(
            "bar_id",
            *key_cols,
            "fetched_at",
            col("previous.price").cast(PRICE_TYPE).alias("old_price"),
            col("price").cast(PRICE_TYPE).alias("new_price"),
            col("previous.volume").alias("old_volume"),
            col("volume").alias("new_volume"),
            isnull("following").alias("is_current"),
        )
    )


def detect_outliers(bars: DataFrame, lookback: int = 20, factor: int = 5) -> DataFrame:
    """Return bars whose price deviates from, or whose volume exceeds, the rolling median by more than ``factor``.

    Uses medians of the preceding ``lookback`` bars so that one outlier cannot mask another.
    """
    lookback_window = symbol_date_window().rowsBetween(-lookback, -1)
    price = to_micro_units("price")
    volume = col("volume")
    with_history = bars.select(
        "*",
        collect_list(price).over(lookback_window).alias("prices"),
        collect_list(when(volume > 0, volume)).over(lookback_window).alias("volumes"),
    ).filter(F.size("prices") == lookback)
    median_price = col("usual.price")
    median_volume = col("usual.volume")
    return (
        evaluate_once(
            with_history,
            "usual",
            struct(
                _median("prices").alias("price"), _median("volumes").alias("volume")
            ),
        )
        .select(
            "symbol",
            "trade_date",
            col("price").cast("double"),
            volume,
            (median_price / 10**PRICE_SCALE).alias("median_price"),
            median_volume.alias("median_volume"),
            ((price > median_price * factor) | (price * factor < median_price)).alias(
                "price_outlier"
            ),
            coalesce(volume > median_volume * factor, lit(False)).alias("volume_spike"),
        )
        .filter(col("price_outlier") | col("volume_spike"))
    )


def _median(array_col: str) -> Column:
    sorted_values = sort_array(array_col)
    size = F.size(array_col)
    low, high = (
        get(sorted_values, shiftright(index, 1)).cast("double")
        for index in (size - 1, size)
    )
    return (low + high) / 2


def find_gaps(bars: DataFrame) -> DataFrame:
    """Return the ranges of consecutive trading days missing after each symbol's first bar.

    Trading days are the dates on which any symbol has a bar. They are indexed, and a gap is a jump in
    the index between two consecutive bars, which avoids generating a row per missing day.
    """
    bars = materialize(bars.select("symbol", "trade_date", "price"))
    trading_days = bars.agg(sort_array(collect_set("trade_date")).alias("days"))
    # Small enough to broadcast: one row per date, regardless of the number of symbols.
    calendar = trading_days.select(
        "days", posexplode("days").alias("day_no", "trade_date")
    ).select(
        "trade_date",
        "day_no",
        get("days", col("day_no") - 1).alias("day_before"),
        get("days", col("day_no") + 1).alias("day_after"),
        F.size("days").cast("bigint").alias("n_trading_days"),
        element_at("days", -1).alias("last_day"),
    )
    next_day_no = lead("day_no").over(symbol_date_window())
    return (
        bars.join(broadcast(calendar), "trade_date")
        .select(
            "symbol",
            col("day_after").alias("gap_start"),
            coalesce(lead("day_before").over(symbol_date_window()), "last_day").alias(
                "gap_end"
            ),
            (coalesce(next_day_no, "n_trading_days") - col("day_no") - 1).alias(
                "n_days"
            ),
            col("price").cast("double").alias("last_price"),
            next_day_no.isNull().alias("is_open"),
        )
        .filter(col("n_days") > 0)
    )


def forward_fill_calendar(bars: DataFrame) -> DataFrame:
    """Forward-fill prices to every calendar day between a symbol's first and last bar; filled days have volume 0."""
    valid_until = coalesce(
        date_sub(lead("trade_date").over(symbol_date_window()), 1), "trade_date"
    )
    is_filled = col("quote_date") > col("trade_date")
    return (
        bars.withColumn("holds_until", valid_until)
        .withColumn("quote_date", explode(sequence("trade_date", "holds_until")))
        .select(
            "symbol",
            "quote_date",
            col("trade_date").alias("source_date"),
            col("price").cast(PRICE_TYPE),
            when(is_filled, 0).otherwise(col("volume")).alias("volume"),
            is_filled.alias("is_filled"),
        )
    )
