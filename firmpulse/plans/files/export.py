"""Export the stored price history in the quotes file format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from firmpulse.functions.text import is_usable
from firmpulse.operators.joins import SaltedRows, fits_broadcast
from firmpulse.plans.ingest.quotes import quote_columns
from firmpulse.sources.scratch import materialize


def build_quote_export(tracked_symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each tracked company to all bars for its symbol. Companies that share a symbol each get the full history."""
    listings = materialize(
        tracked_symbols.filter(is_usable("stock_symbol")).withColumn(
            "symbol", col("stock_symbol")
        )
    )
    if fits_broadcast(listings):
        return bars.join(broadcast(listings), "symbol").select(quote_columns())
    return SaltedRows(listings, ["symbol"]).join(bars).select(quote_columns())
