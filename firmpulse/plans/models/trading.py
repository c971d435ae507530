"""Trading models: next-day volume forecasting and symbol segmentation by risk and liquidity."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lag,
    lit,
    log,
    median,
    row_number,
    stddev_pop,
    struct,
    when,
)

from firmpulse.functions.numbers import clamp
from firmpulse.plans.models.linear import fit_least_squares
from firmpulse.plans.prices.bars import symbol_date_window, with_returns
from firmpulse.plans.prices.peers import RETURN_LIMIT
from firmpulse.sources.scratch import materialize

FORECAST_START_DATE = date(2024, 1, 1)


def predict_volumes(
    bars: DataFrame, forecast_from: date = FORECAST_START_DATE, lookback_bars: int = 20
) -> DataFrame:
    """Forecast the volume of each traded bar on or after ``forecast_from`` from the preceding bars.

    A single model covers symbols of all sizes by predicting the deviation of log volume from its
    trailing mean. It is fitted on the days before ``forecast_from``.
    """
    log_volume = log("volume")

    def trailing_mean(n_bars: int) -> Column:
        return avg(log_volume).over(symbol_date_window().rowsBetween(-n_bars, -1))

    baseline = trailing_mean(lookback_bars)
    previous_abs_return = F.abs(
        clamp(lag("daily_return").over(symbol_date_window()), RETURN_LIMIT)
    )
    features = {
        f"excess_of_last_{n_bars}": trailing_mean(n_bars) - baseline
        for n_bars in (1, 2, 5)
    }
    features["last_move"] = coalesce(previous_abs_return, lit(0.0))
    examples = materialize(
        with_returns(bars.filter(col("volume") > 0))
        .withColumns(
            {
                **features,
                "level": baseline,
                "excess": log_volume - baseline,
                "previous_volume": lag("volume").over(symbol_date_window()),
                "bar_no": row_number().over(symbol_date_window()),
            }
        )
        .filter(col("bar_no") > lookback_bars)
        .drop("price", "daily_return", "bar_no")
    )
    is_training = col("trade_date") < forecast_from
    predicted_excess = fit_least_squares(
        examples.filter(is_training), list(features), "excess"
    )
    forecast = exp(col("level") + predicted_excess).alias("forecast")
    return examples.filter(~is_training).select(
        "symbol", "trade_date", "volume", "previous_volume", forecast
    )


def cluster_symbols(
    bars: DataFrame, n_segments: int = 5, min_returns: int = 60, seed: int = 0
) -> DataFrame:
    """Assign each symbol a ``segment`` by k-means on its median absolute return and median turnover.

    Medians are robust to unit errors. Turnover is log-transformed, and both features are standardised for equal weight.
    """
    turnover = when(col("volume") > 0, col("price").cast("double") * col("volume"))
    symbol_stats = materialize(
        with_returns(bars)
        .groupBy("symbol")
        .agg(
            median(F.abs("daily_return")).alias("typical_move"),
            median(turnover).alias("typical_turnover"),
            count("daily_return").alias("n_returns"),
        )
        .filter((col("n_returns") >= min_returns) & isnotnull("typical_turnover"))
        .drop("n_returns")
    )
    features = [col("typical_move"), log("typical_turnover")]
    moments = symbol_stats.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return symbol_stats.withColumn("segment", lit(0))

    standardised = [
        (feature - mean) / (stddev or 1)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]
    symbol_vectors = symbol_stats.withColumn(
        "features", array_to_vector(array(standardised))
    )
    model = KMeans(k=n_segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
        symbol_vectors
    )
    return model.transform(symbol_vectors).drop("features")
