"""Trend signals from moving averages. Periods are measured in bars, so calendar gaps are ignored."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from firmpulse.plans.prices.bars import symbol_date_window


def detect_crossovers(bars: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Return the bars where the fast moving average rises above the slow one, or falls back to or below it.

    The averages are compared using exact decimal sums, each the difference of two running totals.
    """

    def rolling_sum(n_bars: int) -> Column:
        return col("total") - lag(col("total") - col("price"), n_bars - 1).over(
            symbol_date_window()
        )

    cumulative_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bars.withColumn("total", F.sum("price").over(cumulative_window))
        .withColumns({"fast_sum": rolling_sum(fast), "slow_sum": rolling_sum(slow)})
        .withColumn("is_above", col("fast_sum") * slow > col("slow_sum") * fast)
        .withColumn("was_above", lag("is_above").over(symbol_date_window()))
        .where(col("is_above") != col("was_above"))
        .select(
            "symbol",
            "trade_date",
            when(col("is_above"), "up").otherwise("down").alias("direction"),
            col("price").cast("double"),
            (col("fast_sum").cast("double") / fast).alias(f"average_{fast}"),
            (col("slow_sum").cast("double") / slow).alias(f"average_{slow}"),
        )
    )


def compute_ema_trend(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs), their ratio ``trend``, and its signal line.

    An EMA is recursive, so no window function can express it. The data is partitioned by symbol and sorted
    by date, and all complete symbols in an Arrow batch are processed in one vectorised call.
    """

    def add_ema_columns(pdf: pd.DataFrame) -> pd.DataFrame:
        group_id = pdf["symbol"].ne(pdf["symbol"].shift()).cumsum()

        def ema(values: pd.Series, span: int) -> pd.Series:
            return (
                values.groupby(group_id)
                .ewm(span=span, adjust=False)
                .mean()
                .droplevel(0)
            )

        price = pdf.pop("price")
        pdf[f"ema_{fast}"], pdf[f"ema_{slow}"] = ema(price, fast), ema(price, slow)
        pdf["trend"] = pdf[f"ema_{fast}"] / pdf[f"ema_{slow}"]
        pdf["trend_signal"] = ema(pdf["trend"], signal)
        return pdf

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carryover = None
        for batch in batches:
            pdf = pd.concat([carryover, batch], ignore_index=True)
            is_last_symbol = pdf["symbol"] == pdf["symbol"].iloc[-1]
            carryover = pdf[is_last_symbol].copy()
            if not is_last_symbol.all():
                yield add_ema_columns(pdf[~is_last_symbol].copy())
        if carryover is not None:
            yield add_ema_columns(carryover)

    prices = bars.select("symbol", "trade_date", col("price").cast("double"))
    return (
        prices.repartition("symbol")
        .sortWithinPartitions("symbol", "trade_date")
        .mapInPandas(
            process_partition,
            f"symbol string, trade_date date, ema_{fast} double, ema_{slow} double, trend double, trend_signal double",
        )
    )
