"""Name normalization and word tokenization."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    url_encode,
)

from firmpulse.functions.columns import ColumnOrName, as_column

# Values that the manually maintained lists use for an unknown name, ID or symbol.
PLACEHOLDERS = ("", "N/A")

MIN_TERM_LENGTH = 4


def is_usable(*values: ColumnOrName) -> Column:
    """Check that no value is null or a placeholder. Values are not trimmed, and ``NA`` is a valid symbol."""
    columns = map(as_column, values)
    return reduce(
        and_, (column.isNotNull() & ~column.isin(*PLACEHOLDERS) for column in columns)
    )


def null_to_empty(value: ColumnOrName) -> Column:
    """Cast the value to a string, replacing null with an empty string."""
    return coalesce(as_column(value).cast("string"), lit(""))


def strip_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def scrub(text: ColumnOrName) -> Column:
    """Sanitize text for naive CSV readers: replace line feeds with spaces and remove commas and semicolons."""
    return translate(text, "\n,;", " ")


def percent_encode(text: ColumnOrName) -> Column:
    """Encode text for a URL query, with spaces as ``%20``."""
    return replace(url_encode(text), lit("+"), lit("%20"))


def _to_lowercase(text: ColumnOrName) -> Column:
    # Lowercasing the dotted capital I adds a combining mark, which would split the word.
    return lower(replace(text, lit("İ"), lit("i")))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving order. Null input returns null."""
    return array_remove(split(_to_lowercase(text), r"[^\p{L}\p{N}]+"), "")


def phrase(text: ColumnOrName) -> Column:
    """Normalize text for name matching by joining its words with single spaces."""
    return array_join(words(text), " ")


def terms(*texts: ColumnOrName) -> Column:
    """Extract the distinct lowercase words with at least ``MIN_TERM_LENGTH`` characters."""
    term_pattern = lit(rf"[\p{{L}}\p{{N}}]{{{MIN_TERM_LENGTH},}}")
    return array_distinct(
        regexp_extract_all(_to_lowercase(concat_ws(" ", *texts)), term_pattern, 0)
    )
