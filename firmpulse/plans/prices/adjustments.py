"""Detect and correct for the provider's rescaling of adjusted prices.

After a dividend or a split, the provider rescales all earlier prices. A compact series is then inconsistent
with the stored history, and merging the two would introduce an artificial price jump. Detection uses the
earliest overlapping days (the ``seam`` column), because prices after the event match either way.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from firmpulse.functions.numbers import exact_ratio
from firmpulse.operators.ranking import latest
from firmpulse.plans.ingest.quotes import explode_bars, read_series
from firmpulse.plans.ingest.responses import RESPONSE_ORDER
from firmpulse.sources.scratch import materialize

OVERLAP_DAYS = 5
# Relative tolerance: prices are rounded, so the adjustment factor varies slightly between days.
FACTOR_TOLERANCE = 0.001

_BAR_KEY = ["symbol", "trade_date"]


def get_latest_fetched_bars(responses: DataFrame) -> DataFrame:
    """Return the bars with a positive price from each symbol's latest response that contains any."""
    priced_bars = F.filter("rows", lambda bar: bar["price"] > 0).alias("rows")
    series = read_series(responses).select("request_key", *RESPONSE_ORDER, priced_bars)
    series = series.withColumn("has_bars", coalesce(array_size("rows") > 0, lit(False)))
    return explode_bars(latest(series, ["request_key"], ["has_bars", *RESPONSE_ORDER]))


def _join_fresh_and_stored(
    responses: DataFrame, bars: DataFrame, how: str
) -> DataFrame:
    bar = struct("price", "volume")
    fresh_bars = get_latest_fetched_bars(responses).select(
        *_BAR_KEY, bar.alias("fresh")
    )
    return fresh_bars.join(bars.select(*_BAR_KEY, bar.alias("stored")), _BAR_KEY, how)


def _compute_adjustment_factors(overlap: DataFrame) -> DataFrame:
    """Compute each symbol's earliest fresh-to-stored price ratios (``seam``) and their median (``factor``).

    ``factor`` is null if fewer than :data:`OVERLAP_DAYS` days overlap.
    """
    ratio = exact_ratio("fresh.price", "stored.price").alias("ratio")
    earliest_ratios = F.slice(
        sort_array(collect_list(struct("trade_date", ratio)))["ratio"], 1, OVERLAP_DAYS
    )
    overlap_stats = overlap.groupBy("symbol").agg(
        count("*").alias("n_days"),
        count_if(ratio != 1).alias("n_changed"),
        sort_array(earliest_ratios).alias("seam"),
    )
    return overlap_stats.withColumn(
        "factor", when(col("n_days") >= OVERLAP_DAYS, get("seam", OVERLAP_DAYS // 2))
    )


def detect_rescaled_symbols(responses: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each symbol's fresh and stored bars on overlapping days to detect rescaling.

    A symbol needs a full reload if most of its earliest overlapping days changed by a common ``factor``, which
    rules out isolated restatements. With too few overlapping days, ``factor`` and ``needs_full_reload`` are null.
    """
    matching_ratios = F.filter(
        "seam",
        lambda ratio: (ratio != 1)
        & (F.abs(ratio / col("factor") - 1) <= FACTOR_TOLERANCE),
    )
    is_rescaled = when(isnotnull("factor"), 2 * size(matching_ratios) > OVERLAP_DAYS)
    return (
        _compute_adjustment_factors(_join_fresh_and_stored(responses, bars, "inner"))
        .withColumn("needs_full_reload", is_rescaled)
        .drop("seam")
    )


def splice_history(responses: DataFrame, bars: DataFrame) -> DataFrame:
    """Merge fresh and stored bars, preferring fresh ones and rescaling stored prices by ``factor`` if known."""
    joined = materialize(_join_fresh_and_stored(responses, bars, "full"))
    is_fresh = isnotnull("fresh")
    rescaled_price = col("stored.price").cast("double") * coalesce("factor", lit(1.0))
    return joined.join(
        _compute_adjustment_factors(joined.dropna(subset=["fresh", "stored"])),
        "symbol",
        "left",
    ).select(
        *_BAR_KEY,
        when(is_fresh, col("fresh.price").cast("double"))
        .otherwise(rescaled_price)
        .alias("price"),
        when(is_fresh, col("fresh.volume"))
        .otherwise(col("stored.volume"))
        .alias("volume"),
        "factor",
        when(is_fresh, "response").otherwise("history").alias("origin"),
    )
