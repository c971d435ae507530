"""Parse stored provider responses.

Every response type is converted to a *parse result*: the response without its payload, plus

* ``rows``, the array of records it contributes to a snapshot,
* ``n_rows``, the number of accepted entries, and
* ``status``: ``failed`` (transport error or not a JSON object), ``malformed`` (missing content, as in
  a rate-limit message, or content truncated at an invalid entry), ``empty`` or ``ok``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_entries,
    transform,
    transform_values,
    when,
)

from firmpulse.functions.json_text import (
    wrap_in_envelope,
    tag_numbers,
    parse_envelope,
    extract_valid_document,
)
from firmpulse.functions.text import is_usable
from firmpulse.operators.partitions import evaluate_once
from firmpulse.operators.ranking import latest

FAILED = "failed"
MALFORMED = "malformed"
EMPTY = "empty"
OK = "ok"
RESPONSE_ORDER = ("fetched_at", "response_id")


@dataclass(frozen=True)
class PayloadLayout:
    """The JSON path to a payload's entries and the schema of a single entry.

    The entries form an array or, if ``keyed``, an object. With ``marks_numbers``, numbers keep their
    original formatting, and values must be decoded with :func:`firmpulse.functions.json_text.as_written`.
    """

    path: tuple[str, ...]
    entry: str
    keyed: bool = False
    marks_numbers: bool = False

    def schema(self, entry_schema: str) -> str:
        schema = (
            f"map<string, {entry_schema}>" if self.keyed else f"array<{entry_schema}>"
        )
        for name in reversed(self.path):
            schema = f"struct<`{name}`: {schema}>"
        return schema

    def entries(self, document: Column) -> Column:
        for name in self.path:
            document = document[name]
        return document


def get_request_keys(reference_list: DataFrame, key_col: str) -> DataFrame:
    """Return the distinct valid values of ``key_col``, with the row count for each as ``n_entries``."""
    valid_entries = reference_list.filter(is_usable(key_col))
    return valid_entries.groupBy(col(key_col).alias("request_key")).agg(
        count("*").alias("n_entries")
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    return latest(responses, ["request_key"], RESPONSE_ORDER)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["response_id"])


def parse_payloads(responses: DataFrame, layout: PayloadLayout) -> DataFrame:
    """Replace the payload with ``is_object`` and ``content`` (its entries in document order, or null).

    A well-formed payload is parsed once. On a schema mismatch it is reparsed entry by entry, so that
    an entry of the wrong type does not affect the others.
    """
    payload = when(isnull("fetch_error"), col("payload"))
    envelope = wrap_in_envelope(
        tag_numbers(payload) if layout.marks_numbers else payload
    )
    parsed = evaluate_once(
        responses, "_parsed", parse_envelope(envelope, layout.schema(layout.entry))
    )

    parsed_envelope = col("_parsed")
    corrupt_record = col("_parsed.unparsed")
    raw_entries = layout.entries(
        parse_envelope(corrupt_record, layout.schema("string"))["members"]["document"]
    )
    if layout.keyed:
        fallback_entries = transform_values(
            raw_entries, lambda _, entry: from_json(entry, layout.entry)
        )
    else:
        fallback_entries = transform(
            raw_entries, lambda entry: from_json(entry, layout.entry)
        )

    generic_envelope = parse_envelope(corrupt_record, "struct<_: string>")
    is_object = (
        extract_valid_document(parsed_envelope).isNotNull()
        | extract_valid_document(generic_envelope).isNotNull()
    )
    content = when(
        corrupt_record.isNull(), layout.entries(parsed_envelope["members"]["document"])
    ).otherwise(fallback_entries)
    content = when(col("is_object"), map_entries(content) if layout.keyed else content)
    return evaluate_once(
        parsed.withColumn("is_object", is_object), "content", content
    ).drop("_parsed", "payload")


def build_parse_result(
    parsed: DataFrame, rows: Column, n_rows: Column, is_cut: Column
) -> DataFrame:
    """Replace ``is_object`` and ``content`` with the ``status``, ``n_rows`` and ``rows`` of a parse result."""
    status = (
        when(~col("is_object"), FAILED)
        .when(isnull("content") | is_cut, MALFORMED)
        .when(n_rows == 0, EMPTY)
        .otherwise(OK)
    )
    result_cols = {
        "status": status,
        "n_rows": coalesce(n_rows, lit(0)).cast("bigint"),
        "rows": rows,
    }
    return parsed.withColumns(result_cols).drop("is_object", "content")


def flatten(parse_results: DataFrame) -> DataFrame:
    """Explode ``rows`` into one row per element. Null or empty arrays produce no rows."""
    # explode_outer prevents the optimizer from recomputing the array for an inferred size filter.
    exploded = parse_results.withColumn("_row", explode_outer("rows")).filter(
        isnotnull("_row")
    )
    return exploded.select("*", "_row.*").drop("_row", "rows")
