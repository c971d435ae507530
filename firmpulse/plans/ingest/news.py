"""Parse article-search responses into news articles per company."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    transform,
)

from firmpulse.functions.columns import ColumnOrName
from firmpulse.functions.json_text import as_written, is_tagged_number
from firmpulse.functions.text import null_to_empty, scrub
from firmpulse.plans.ingest.responses import (
    PayloadLayout,
    build_parse_result,
    parse_payloads,
)
from firmpulse.sources.csv_files import NEWS_FILE

# Article schema, using the provider's field names.
ARTICLE_SEARCH = PayloadLayout(
    path=("articles", "results"),
    entry="""struct<
        title: string, body: string, lang: string, url: string,
        date: string, time: string, dateTime: string,
        image: string, sentiment: string, shares: string, wgt: string,
        source: struct<
            uri: string,
            title: string,
            ranking: struct<importanceRank: string>,
            location: struct<country: struct<label: struct<eng: string>>>>>""",
    marks_numbers=True,
)

_PASSTHROUGH_FIELDS = (
    "title",
    "lang",
    "url",
    "date",
    "time",
    "dateTime",
    "image",
    "sentiment",
    "shares",
    "wgt",
)
_NAME_COLUMN, *_ARTICLE_COLUMNS = NEWS_FILE.columns


def format_article_cells(values: Iterable[ColumnOrName]) -> list[Column]:
    """Format article values, given in file column order, as sanitized, non-null columns of the news file."""
    return [
        scrub(null_to_empty(value)).alias(name)
        for name, value in zip(_ARTICLE_COLUMNS, values, strict=True)
    ]


def news_columns() -> list[Column]:
    """Return the news file's output columns, selected from companies joined to formatted articles."""
    return [scrub("company_name").alias(_NAME_COLUMN), *map(col, _ARTICLE_COLUMNS)]


def read_articles(responses: DataFrame) -> DataFrame:
    """Return parse results whose ``rows`` hold the formatted fields of each article, excluding the body."""

    def format_article(article: Column) -> Column:
        source = article["source"]
        source_fields = (
            source["title"],
            source["ranking"]["importanceRank"],
            source["location"]["country"]["label"]["eng"],
        )
        return struct(
            *format_article_cells(
                map(
                    as_written,
                    [*(article[name] for name in _PASSTHROUGH_FIELDS), *source_fields],
                )
            )
        )

    parsed = parse_payloads(responses, ARTICLE_SEARCH)
    return build_parse_result(
        parsed,
        transform("content", format_article),
        array_size("content"),
        is_cut=lit(False),
    )


def extract_raw_articles(responses: DataFrame) -> DataFrame:
    """Return one row per response and ``result_no``, with the article's raw field values."""
    metadata_cols = [
        "response_id",
        col("request_key").alias("company_name"),
        "fetched_at",
    ]
    results = parse_payloads(responses, ARTICLE_SEARCH).select(
        *metadata_cols, posexplode_outer("content").alias("result_no", "article")
    )
    field_paths = (*_PASSTHROUGH_FIELDS, "body", "source.uri")
    fields = {
        name.replace(".", "_"): as_written(col(f"article.{name}"))
        for name in field_paths
    }
    fields["sentiment_is_number"] = is_tagged_number(col("article.sentiment"))
    return results.filter(isnotnull("result_no")).withColumns(fields).drop("article")
