"""Build provider API requests, one per distinct key. Credentials are not included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from firmpulse.functions.text import is_usable, percent_encode, strip_space
from firmpulse.plans.ingest.responses import get_request_keys
from firmpulse.plans.news.mentions import explode_company_names
from firmpulse.plans.news.search import NewsSearch, get_blacklisted_sources

QUOTE_ENDPOINT = "https://quotes.example/query"
OUTPUT_SIZES = ("compact", "full")

# Provider flags that select the result fields. Everything except concepts is requested.
INCLUDED_FIELDS = {
    "includeArticleTitle": True,
    "includeArticleBasicInfo": True,
    "includeArticleBody": True,
    "includeArticleSocialScore": True,
    "includeArticleSentiment": True,
    "includeArticleConcepts": False,
    "includeArticleCategories": True,
    "includeArticleLocation": True,
    "includeArticleImage": True,
    "includeArticleDuplicateList": True,
    "includeArticleOriginalArticle": True,
    "includeSourceTitle": True,
    "includeSourceDescription": True,
    "includeSourceLocation": True,
    "includeSourceRanking": True,
    "includeConceptLabel": False,
}


def build_symbol_requests(
    companies: DataFrame, endpoint: str = QUOTE_ENDPOINT
) -> DataFrame:
    """Build one search request per company name, with ``n_rows`` counting the input rows that share the name."""
    template = "%s?function=SYMBOL_SEARCH&keywords=%s&datatype=json"
    url = format_string(template, lit(endpoint), percent_encode("request_key"))
    keys = get_request_keys(companies, "company_name")
    return keys.select(
        "request_key", url.alias("url"), col("n_entries").alias("n_rows")
    )


def build_quote_requests(
    tracked_symbols: DataFrame, endpoint: str = QUOTE_ENDPOINT, size: str = "compact"
) -> DataFrame:
    """Build one request per distinct symbol, with counts of the rows and companies that share it."""
    if size not in OUTPUT_SIZES:
        raise ValueError(f"The size must be one of {OUTPUT_SIZES}, not {size!r}")
    template = (
        "%s?function=TIME_SERIES_DAILY_ADJUSTED&symbol=%s&outputsize=%s&datatype=json"
    )
    url = format_string(template, lit(endpoint), "request_key", lit(size))
    return (
        tracked_symbols.filter(is_usable("stock_symbol"))
        .groupBy(col("stock_symbol").alias("request_key"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("company_name").alias("n_companies"),
        )
        .select("request_key", url.alias("url"), "n_rows", "n_companies")
    )


def build_news_requests(
    aliases: DataFrame, blacklist: DataFrame, search: NewsSearch
) -> DataFrame:
    """Build one search request per company, matching any of its names. Each request includes the full blacklist."""
    names = explode_company_names(aliases)
    keyword = when(strip_space("name") != "", col("name"))
    ignored_sources = get_blacklisted_sources(blacklist).agg(
        sort_array(collect_list("source_uri"))
    )
    return (
        names.groupBy(col("company_name").alias("request_key"))
        .agg(sort_array(collect_set(keyword)).alias("keywords"))
        .withColumn("ignored_sources", ignored_sources.scalar())
        .withColumn("date_start", lit(search.first_day.isoformat()))
        .withColumn("date_end", lit(search.as_of.isoformat()))
        .withColumn("request_body", to_json(_build_search_body(search)))
    )


def _build_search_body(search: NewsSearch) -> Column:
    """Build the request body. Duplicate and event filters are disabled so that they drop nothing upstream."""
    conditions = {
        "dateStart": col("date_start"),
        "dateEnd": col("date_end"),
        "keyword": {"$or": col("keywords")},
        "keywordLoc": "body,title",
        "lang": {"$or": list(search.languages)},
        "ignoreSourceUri": {"$or": col("ignored_sources")},
    }
    filters = {
        "dataType": list(search.content_types),
        "isDuplicate": "keepAll",
        "hasDuplicate": "keepAll",
        "hasEvent": "keepAll",
        "startSourceRankPercentile": search.rank_range[0],
        "endSourceRankPercentile": search.rank_range[1],
    }
    paging = {
        "action": "getArticles",
        "articlesPage": 1,
        "articlesCount": search.page_size,
        "articlesSortBy": "date",
        "articleBodyLen": search.body_length,
    }
    return _to_json_column(
        {
            **paging,
            "query": {"$query": conditions, "$filter": filters},
            **INCLUDED_FIELDS,
        }
    )


def _to_json_column(value: object) -> Column:
    if isinstance(value, dict):
        return struct(
            *(_to_json_column(member).alias(name) for name, member in value.items())
        )
    return lit(value)
