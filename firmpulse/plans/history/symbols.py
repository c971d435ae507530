"""History of company-to-symbol mappings with validity periods (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from firmpulse.operators.joins import join_materialized
from firmpulse.operators.ordering import add_row_position
from firmpulse.plans.history.loads import Load
from firmpulse.plans.ingest.responses import RESPONSE_ORDER, deduplicate_responses
from firmpulse.plans.ingest.symbols import MIN_SCORE, parse_matches
from firmpulse.sources.scratch import materialize
from firmpulse.sources.stored_tables import (
    AppendTable,
    UpsertTable,
    hash_partition,
    collect_partitions,
)


class SymbolHistory:
    """The validity periods of all mappings, and the search results they are derived from.

    Results are retained so that late-arriving responses can be ordered correctly. Each load recomputes
    the periods of its companies and writes only those that changed. Both tables are hash-partitioned
    by company, so a load reads only the buckets that contain its companies.
    """

    def __init__(self, spark: SparkSession, path: str, min_score: float = MIN_SCORE):
        self._min_score = min_score
        self._results = AppendTable(
            spark,
            f"{path}/search_results",
            "company_name string, response_id bigint, fetched_at timestamp_ntz, symbols array<string>, bucket int",
            key=["response_id"],
            partition="bucket",
        )
        self.periods = UpsertTable(
            spark,
            f"{path}/periods",
            """company_name string, symbol string, first_response_id bigint,
               valid_from timestamp_ntz, valid_to timestamp_ntz, n_responses bigint""",
            key=["company_name", "symbol", "first_response_id"],
            partition=hash_partition("company_name"),
        )

    def add_responses(self, load: Load) -> None:
        results = extract_search_results(load.rows, self._min_score).withColumn(
            "bucket", hash_partition("company_name")
        )
        results = materialize(results)
        buckets = collect_partitions(results, col("bucket"))
        self._results.append(self._results.without_stored(results, buckets))
        companies = materialize(results.select("company_name").distinct())

        def filter_affected_companies(df: DataFrame) -> DataFrame:
            return join_materialized(df, companies, ["company_name"])

        periods = build_validity_periods(
            filter_affected_companies(self._results.read(buckets))
        )
        self.periods.replace(
            periods, filter_affected_companies, load.start.isoformat(), buckets
        )


def extract_search_results(responses: DataFrame, min_score: float) -> DataFrame:
    """Return the distinct ``symbols`` scoring above ``min_score`` in each response.

    Responses without a match list are dropped, so a provider outage does not close a validity period.
    """
    valid_matches = F.filter(
        "content",
        lambda match: match["symbol"].isNotNull() & (match["score"] > min_score),
    )
    valid_responses = parse_matches(deduplicate_responses(responses)).filter(
        isnotnull("content")
    )
    symbols = array_distinct(valid_matches["symbol"]).alias("symbols")
    return valid_responses.select(
        col("request_key").alias("company_name"), *RESPONSE_ORDER, symbols
    )


def build_validity_periods(results: DataFrame) -> DataFrame:
    """Return one row per run of a company's consecutive results that contain a symbol (gaps and islands).

    A run opens when the previous result lacks the symbol and closes when the next one lacks it. Only these
    boundary rows are kept, so each opening row either also closes the run or is followed by the closing row.
    """

    def lacks_symbol(neighbour: str) -> Column:
        return ~coalesce(
            array_contains(f"{neighbour}.symbols", col("symbol")), lit(False)
        )

    ordered = add_row_position(
        results, ["company_name"], RESPONSE_ORDER, neighbours=["fetched_at", "symbols"]
    )
    boundaries = (
        ordered.withColumn("symbol", explode("symbols"))
        .select(
            "company_name",
            "symbol",
            *RESPONSE_ORDER,
            col("position").alias("result_no"),
            lacks_symbol("previous").alias("opens"),
            when(
                lacks_symbol("following"), struct("position", "following.fetched_at")
            ).alias("close"),
        )
        .filter(col("opens") | isnotnull("close"))
    )
    period_end = coalesce("close", "following.close")
    return (
        add_row_position(
            boundaries, ["company_name", "symbol"], ["result_no"], neighbours=["close"]
        )
        .filter("opens")
        .select(
            "company_name",
            "symbol",
            col("response_id").alias("first_response_id"),
            col("fetched_at").alias("valid_from"),
            period_end["fetched_at"].alias("valid_to"),
            (period_end["position"] - col("result_no") + 1).alias("n_responses"),
        )
    )
