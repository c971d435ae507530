"""Parsing and formatting of prices and volumes, plus arithmetic that returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    rint,
    stddev_pop,
    substring_index,
    translate,
    try_divide,
    var_pop,
    when,
)

from firmpulse.functions.columns import ColumnOrName, as_column

PRICE_SCALE = 6
PRICE_TYPE = f"decimal(24,{PRICE_SCALE})"


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Check whether the text consists of digits with an optional minus sign and fractional part."""
    return as_column(text).rlike(r"^-?\d+(\.\d+)?\z")


def is_whole_number(text: ColumnOrName) -> Column:
    """Check whether the text is an integer-valued plain decimal: ``12`` or ``12.0``, but not ``12.7``."""
    return as_column(text).rlike(r"^-?\d+(\.0+)?\z")


def plain_decimal(text: ColumnOrName, data_type: str = PRICE_TYPE) -> Column:
    """Parse a plain decimal, or return null. A direct cast would also accept ``NaN`` and surrounding whitespace."""
    return when(is_plain_decimal(text), as_column(text).try_cast(data_type))


def finite_number(text: ColumnOrName) -> Column:
    """Parse a double in decimal or scientific notation, such as ``.5`` or ``1e-3``, or return null."""
    text = as_column(text)
    return when(
        text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), text.try_cast("double")
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse an integer, or return null. A direct cast would reject ``12.0``."""
    return when(is_whole_number(text), substring_index(text, ".", 1).try_cast("bigint"))


def swap_decimal_separator(text: ColumnOrName) -> Column:
    """Swap commas and periods, so that a value with the wrong separator still fails to parse."""
    return translate(text, ",.", ".,")


def format_price(price: ColumnOrName) -> Column:
    """Format a decimal rounded half up to two places, with a decimal comma and no thousands separator."""
    return swap_decimal_separator(as_column(price).cast("decimal(38,2)").cast("string"))


def clamp(value: ColumnOrName, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``, preserving nulls."""
    value = as_column(value)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def to_micro_units(value: ColumnOrName) -> Column:
    """Scale a decimal to an integer-valued double of millionths for fast, exact addition and comparison."""
    return rint(as_column(value).cast("double") * 10**PRICE_SCALE)


def exact_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two decimals as doubles so that equal ratios produce identical results.

    Without scaling, 1.1 / 1.0 and 3.3 / 3.0 would differ in the last bit, and floating-point
    error would break ties. Division by zero returns null.
    """
    return try_divide(to_micro_units(numerator), to_micro_units(denominator))


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of a decimal column as a double; ``avg`` would round it to a few places."""
    return exact_ratio(F.sum(value), count(value))


def _has_variance(value: ColumnOrName) -> Column:
    return F.min(value) < F.max(value)


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        _has_variance(left) & _has_variance(right),
        try_divide(covar_pop(left, right), stddev_product),
    )


def regression_slope(response: ColumnOrName, predictor: ColumnOrName) -> Column:
    """Aggregate function: return the OLS slope of two non-null columns, or null if the predictor is constant."""
    return when(
        _has_variance(predictor),
        try_divide(covar_pop(response, predictor), var_pop(predictor)),
    )
