"""Parse daily-series responses into adjusted price and volume per symbol and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    transform,
    when,
)

from firmpulse.functions.arrays import deduplicate_by_key, take_while_valid
from firmpulse.functions.dates import iso_date
from firmpulse.functions.numbers import (
    is_plain_decimal,
    is_whole_number,
    plain_decimal,
    whole_number,
)
from firmpulse.plans.ingest.responses import (
    PayloadLayout,
    build_parse_result,
    deduplicate_responses,
    flatten,
    parse_payloads,
)

# Daily-series schema, using the provider's field names. Only adjusted close and volume are read.
DAILY_SERIES = PayloadLayout(
    path=("Time Series (Daily)",),
    entry="struct<`5. adjusted close`: string, `6. volume`: string>",
    keyed=True,
)

_DAYS_TYPE = (
    "array<struct<day_key: string, text: struct<price: string, volume: string>>>"
)


def parse_days(responses: DataFrame) -> DataFrame:
    """Parse each response into a ``content`` array deduplicated by day, leaving values as strings."""
    parsed = parse_payloads(responses, DAILY_SERIES).withColumn(
        "content", col("content").cast(_DAYS_TYPE)
    )
    return parsed.withColumn("content", deduplicate_by_key(col("content"), "day_key"))


def read_series(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return parse results whose ``rows`` are bars of ``trade_date``, ``price`` and ``volume``.

    A series is truncated at the first day with a missing field, and days with invalid dates are
    dropped. The provider sometimes flips the sign of a price, so the absolute value is used. An
    unparseable number becomes null or, if ``strict``, fails the job; an empty string is always null.
    """

    def validate_number(number: Column, raw_value: Column) -> Column:
        if not strict:
            return number
        error_message = format_string(
            "Unreadable number '%s' in the series of %s", raw_value, "request_key"
        )
        return when(
            number.isNull() & (raw_value != ""), raise_error(error_message)
        ).otherwise(number)

    def parse_bar(day: Column) -> Column:
        price = day["text"]["price"]
        volume = day["text"]["volume"]
        return struct(
            iso_date(day["day_key"]).alias("trade_date"),
            validate_number(F.abs(plain_decimal(price)), price).alias("price"),
            validate_number(whole_number(volume), volume).alias("volume"),
        )

    valid_prefix = take_while_valid(
        col("content"),
        lambda day: day["text"]["price"].isNull() | day["text"]["volume"].isNull(),
    )
    bars = F.filter(
        transform("trusted", parse_bar), lambda row: row["trade_date"].isNotNull()
    )
    n_days = array_size("trusted")
    parsed = parse_days(responses).withColumn("trusted", valid_prefix)
    return build_parse_result(
        parsed, bars, n_days, is_cut=n_days < array_size("content")
    ).drop("trusted")


def quote_columns() -> list[Column]:
    """Return the quotes file's output columns, selected from tracked symbols joined to bars."""
    return [
        col("company_name").alias("Company_Name"),
        col("company_id").alias("Company_ID"),
        col("stock_symbol").alias("Stock_Symbol"),
        col("trade_date").alias("Date"),
        col("price").alias("Stock_price"),
        col("volume").alias("Volume"),
        col("stock_region").alias("Stock_Region"),
        col("stock_currency").alias("Stock_Currency"),
    ]


def explode_bars(parse_results: DataFrame) -> DataFrame:
    """Explode parse results into one row per response and trade date."""
    symbol = col("request_key").alias("symbol")
    return flatten(parse_results).select(
        "response_id", "trade_date", symbol, "fetched_at", "price", "volume"
    )


def find_rejected_values(responses: DataFrame) -> DataFrame:
    """Return every missing or unparseable date, price and volume across all responses."""

    def validate_field(field: str, raw_col: str, is_parseable: Column) -> Column:
        reason = when(isnull(raw_col), "missing").when(~is_parseable, "unreadable")
        return struct(
            lit(field).alias("field"),
            reason.alias("reason"),
            col(raw_col).alias("raw_value"),
        )

    field_checks = array(
        validate_field("day", "day_key", iso_date("day_key").isNotNull()),
        validate_field(
            "price",
            "text.price",
            is_plain_decimal("text.price") | (col("text.price") == ""),
        ),
        validate_field(
            "volume",
            "text.volume",
            is_whole_number("text.volume") | (col("text.volume") == ""),
        ),
    )
    days = flatten(
        parse_days(deduplicate_responses(responses)).withColumnRenamed(
            "content", "rows"
        )
    )
    return (
        days.select("*", inline(field_checks))
        .filter(isnotnull("reason"))
        .select(
            "response_id",
            "day_key",
            "field",
            col("request_key").alias("symbol"),
            "reason",
            "raw_value",
        )
    )
