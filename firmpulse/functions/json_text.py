"""Strict JSON parsing that preserves the original formatting of numbers.

By default, Spark ignores trailing content after a complete value, accepts ``NaN``, and reformats numbers
that it reads as strings, so ``0.0001`` becomes ``1.0E-4``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, map_keys, regexp_replace, when

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# These sentinels are Unicode noncharacters, reserved for internal use, so they should not appear in documents.
_END_MARK, _NUMBER_MARK = "﷐", "﷑"

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NUMBER_PREFIX_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'


def wrap_in_envelope(text: Column) -> Column:
    """Wrap JSON text as an object's first member, so trailing content yields a parse error or an extra member."""
    return concat(lit('{"members":{"document":'), text, lit(f',"{_END_MARK}":null}}}}'))


def parse_envelope(envelope: Column, schema: str) -> Column:
    """Parse an envelope. If it is malformed or does not match the schema, ``unparsed`` holds its raw text."""
    return from_json(
        envelope, f"members map<string, {schema}>, unparsed string", _JSON_OPTIONS
    )


def extract_valid_document(parsed: Column) -> Column:
    """Return the document if the text was exactly one valid value matching the schema, otherwise null."""
    is_single_value = map_keys(parsed["members"]) == lit(["document", _END_MARK])
    return when(
        is_single_value & parsed["unparsed"].isNull(), parsed["members"]["document"]
    )


def tag_numbers(text: Column) -> Column:
    """Convert each number in JSON text to a sentinel-prefixed string. Invalid JSON remains invalid."""
    return regexp_replace(
        text,
        rf"{_NUMBER_PREFIX_PATTERN}({_NUMBER_PATTERN})(?=\s*+[,\]}}])",
        f'$1"{_NUMBER_MARK}$2"',
    )


def is_tagged_number(value: Column) -> Column:
    """Check whether a string parsed after :func:`tag_numbers` was a number in the source document."""
    return value.startswith(_NUMBER_MARK)


def as_written(value: Column) -> Column:
    """Strip number tags from a parsed string, number or compact JSON value, restoring the original literals."""
    untagged = regexp_replace(value, f'"?{_NUMBER_MARK}([^"]*)"?', "$1")
    return when(value.contains(_NUMBER_MARK), untagged).otherwise(value)
