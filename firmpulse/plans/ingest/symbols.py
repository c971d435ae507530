"""Parse symbol-search responses to map company names to stock symbols."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    desc,
    isnull,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from firmpulse.functions.arrays import take_while_valid
from firmpulse.functions.numbers import finite_number, plain_decimal
from firmpulse.functions.text import is_usable
from firmpulse.plans.ingest.responses import (
    PayloadLayout,
    build_parse_result,
    flatten,
    get_latest_responses,
    parse_payloads,
)

# A match is accepted if its score is strictly above this threshold.
MIN_SCORE = 0.299

# Maps column names to the provider's field names for a match.
MATCH_FIELDS = {
    "symbol": "1. symbol",
    "stock_name": "2. name",
    "stock_type": "3. type",
    "region": "4. region",
    "currency": "8. currency",
    "score_text": "9. matchScore",
}
SYMBOL_SEARCH = PayloadLayout(
    path=("bestMatches",),
    entry="struct<{}>".format(
        ", ".join(f"`{name}`: string" for name in MATCH_FIELDS.values())
    ),
)


def _is_complete(match: Column) -> Column:
    return concat(
        match["symbol"], match["stock_name"], match["region"], match["currency"]
    ).isNotNull()


def parse_matches(responses: DataFrame) -> DataFrame:
    """Parse each response into a ``content`` array of matches, with ``match_no`` and a plain decimal ``score``."""

    def normalize_match(entry: Column, index: Column) -> Column:
        fields = (entry[source].alias(name) for name, source in MATCH_FIELDS.items())
        score = plain_decimal(entry[MATCH_FIELDS["score_text"]], "double")
        return struct((index + 1).alias("match_no"), *fields, score.alias("score"))

    return parse_payloads(responses, SYMBOL_SEARCH).withColumn(
        "content", transform("content", normalize_match)
    )


def read_matches(responses: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return parse results whose ``rows`` are all matches above ``min_score``, not only the best one.

    A response is truncated at its first invalid match: one with an unparseable score, or one above the
    threshold with a missing field. A ``NaN`` score does not truncate the response, but is never accepted.
    """

    def parse_score(match: Column) -> Column:
        return finite_number(match["score_text"])

    def is_invalid(match: Column) -> Column:
        is_unparseable = parse_score(match).isNull() & ~match["score_text"].eqNullSafe(
            "NaN"
        )
        return is_unparseable | (
            (parse_score(match) > min_score) & ~_is_complete(match)
        )

    parsed = parse_matches(responses).withColumn(
        "trusted", take_while_valid(col("content"), is_invalid)
    )
    parsed = parsed.withColumn(
        "rows", F.filter("trusted", lambda match: parse_score(match) > min_score)
    )
    is_truncated = array_size("trusted") < array_size("content")
    return build_parse_result(
        parsed, col("rows"), array_size("rows"), is_truncated
    ).drop("trusted")


def symbol_columns() -> list[Column]:
    """Return the symbols file's output columns, selected from companies joined to matches."""
    return [
        col("company_name").alias("Company_Name"),
        col("company_id").alias("Company_ID"),
        col("stock_name").alias("Stock_Name"),
        col("symbol").alias("Stock_Symbol"),
        col("region").alias("Stock_Region"),
        col("currency").alias("Stock_Currency"),
    ]


def get_latest_matches(responses: DataFrame) -> DataFrame:
    """Return one row per match in each company's latest response, including invalid and low-scoring matches."""
    return flatten(
        parse_matches(get_latest_responses(responses)).select(
            "request_key", col("content").alias("rows")
        )
    )


def classify_candidates(
    responses: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Assign a ``verdict`` to every match in the latest responses. An invalid match does not affect the others."""
    fields = ["symbol", "stock_name", "region", "currency"]
    verdict = (
        when(isnull("score"), "no_score")
        .when(col("score") <= min_score, "below")
        .when(~_is_complete(struct(*fields)), "incomplete")
        .otherwise("accepted")
    )
    return get_latest_matches(responses).select(
        "request_key", "match_no", *fields, "score", verdict.alias("verdict")
    )


def reconcile(
    tracked_symbols: DataFrame, responses: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the status of each (company, symbol) pair that is tracked, matched by the latest search, or both."""
    join_keys = ["company_name", "symbol"]
    tracked_pairs = (
        tracked_symbols.select("company_name", col("stock_symbol").alias("symbol"))
        .filter(is_usable(*join_keys))
        .distinct()
    )
    matches = get_latest_matches(responses).withColumnRenamed(
        "request_key", "company_name"
    )
    accepted_matches = matches.filter(
        is_usable(*join_keys) & (col("score") > min_score)
    )
    matched_pairs = accepted_matches.groupBy(join_keys).agg(
        F.max("score").alias("score")
    )
    # A company's pairs all come from one response, so each window partition is small.
    score_window = Window.partitionBy("company_name").orderBy(desc("score"), "symbol")
    matched_pairs = matched_pairs.withColumn(
        "is_best", row_number().over(score_window) == 1
    )

    status = (
        when(isnull("score"), "unconfirmed")
        .when(isnull("is_tracked"), "proposed")
        .otherwise("confirmed")
    )
    joined = tracked_pairs.withColumn("is_tracked", lit(True)).join(
        matched_pairs, join_keys, "full"
    )
    return joined.select(*join_keys, status.alias("status"), "score", "is_best").fillna(
        {"is_best": False}
    )
