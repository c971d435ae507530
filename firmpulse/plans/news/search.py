"""News search that runs against the stored corpus instead of the provider's API."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    greatest,
    isnotnull,
    lit,
    substring,
    when,
)

from firmpulse.functions.dates import format_time_of_day, iso_instant
from firmpulse.functions.text import strip_space
from firmpulse.operators.joins import sieved
from firmpulse.operators.ordering import add_row_position
from firmpulse.operators.ranking import top_k
from firmpulse.plans.ingest.news import format_article_cells, news_columns
from firmpulse.plans.news.corpus import (
    SOURCE_COUNTRY,
    SOURCE_RANK,
    SOURCE_TITLE,
    deduplicate_articles,
)
from firmpulse.plans.news.mentions import TEXT_FIELDS, find_mentions, find_name_matches
from firmpulse.sources.scratch import materialize

# Default search parameters.
LOOK_BACK_DAYS = 30
LANGUAGES = ("eng", "deu")
CONTENT_TYPES = ("news", "pr")
ALL_RANKS = (0, 100)
PAGE_SIZE = 100
UNLIMITED_BODY_LENGTH = -1

# Maps each available result field to its column in the corpus.
FIELDS = {
    "title": "title",
    "body": "body",
    "url": "url",
    "lang": "lang",
    "pub_date": "pub_date",
    "published_at": "published_at",
    "image": "image",
    "sentiment": "sentiment",
    "shares": "shares",
    "wgt": "wgt",
    "categories": "categories",
    "original_article_id": "original_article_id",
    "source_uri": "source_uri",
    "source_title": SOURCE_TITLE,
    "source_rank": SOURCE_RANK,
    "source_country": SOURCE_COUNTRY,
}


@dataclass(frozen=True)
class NewsSearch:
    """Search parameters. The date range runs from ``days`` days before ``as_of`` to ``as_of``, inclusive.

    A flag set to ``None`` or the full rank range disables that filter, so articles with null values are kept too.
    """

    as_of: date
    days: int = LOOK_BACK_DAYS
    languages: tuple[str, ...] = LANGUAGES
    content_types: tuple[str, ...] = CONTENT_TYPES
    is_duplicate: bool | None = None
    has_duplicate: bool | None = None
    has_event: bool | None = None
    rank_range: tuple[int, int] = ALL_RANKS
    page_size: int = PAGE_SIZE
    body_length: int = UNLIMITED_BODY_LENGTH
    excluded_fields: tuple[str, ...] = ()

    @property
    def first_day(self) -> date:
        return self.as_of - timedelta(days=self.days)

    def condition(self) -> Column:
        """Return the article filter, using only comparisons that support Parquet predicate pushdown."""
        return col("pub_date").between(self.first_day, self.as_of) & self.on_any_day()

    def on_any_day(self) -> Column:
        """Return the article filter without the date range. ``pub_date`` must still be non-null."""
        condition = col("lang").isin(*self.languages) & col("data_type").isin(
            *self.content_types
        )
        condition &= isnotnull("pub_date")
        for flag in ("is_duplicate", "has_duplicate", "has_event"):
            if getattr(self, flag) is not None:
                condition &= col(flag) == getattr(self, flag)
        if self.rank_range != ALL_RANKS:
            condition &= col("rank_percentile").between(*self.rank_range)
        return condition

    def field(self, name: str) -> Column:
        """Return the column for a result field. Excluded fields are null; the body is truncated to ``body_length``."""
        value = col(FIELDS[name])
        if name == "body" and self.body_length != UNLIMITED_BODY_LENGTH:
            value = substring(value, 1, self.body_length)
        return when(lit(name not in self.excluded_fields), value).alias(name)


# Default end date of the lookback period. A fixed date keeps query results
# reproducible; scheduled runs pass their own.
DEFAULT_AS_OF = date(2024, 2, 10)
DEFAULT_SEARCH = NewsSearch(DEFAULT_AS_OF)


def newest_first() -> list[Column]:
    return [desc("pub_date"), desc_nulls_last("published_at"), asc("article_id")]


def get_blacklisted_sources(blacklist: DataFrame) -> DataFrame:
    """Return the non-null blacklist entries with surrounding whitespace trimmed."""
    return blacklist.filter(isnotnull("source_uri")).select(
        strip_space("source_uri").alias("source_uri")
    )


def exclude_blacklisted(articles: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop rows whose ``source_uri`` is blacklisted. Rows with a null source are kept."""
    return articles.join(get_blacklisted_sources(blacklist), "source_uri", "left_anti")


def filter_eligible_articles(
    articles: DataFrame, blacklist: DataFrame, search: NewsSearch
) -> DataFrame:
    return exclude_blacklisted(articles.filter(search.condition()), blacklist)


def filter_eligible_articles_all_dates(
    articles: DataFrame, blacklist: DataFrame, search: NewsSearch
) -> DataFrame:
    """Apply the search filters and the blacklist, ignoring the search's date range."""
    return exclude_blacklisted(articles.filter(search.on_any_day()), blacklist)


def select_articles(
    articles: DataFrame, blacklist: DataFrame, search: NewsSearch, fields: list[str]
) -> DataFrame:
    """Return the deduplicated eligible articles with the given :data:`FIELDS`, regardless of company mentions."""
    return deduplicate_articles(
        filter_eligible_articles(articles, blacklist, search),
        *map(search.field, fields),
    )


def get_first_pages(mentions: DataFrame, page_size: int) -> DataFrame:
    """Return each company's newest ``page_size`` mentions with their ``rank_no``."""
    return top_k(mentions, ["company_name"], newest_first(), page_size)


def build_news_file_rows(
    aliases: DataFrame, eligible_articles: DataFrame, page_size: int
) -> DataFrame:
    """Build each company's first page of results in the news file format.

    Ranking uses only IDs and dates; the remaining columns are joined back for the selected articles.
    """
    first_pages = get_first_pages(
        find_mentions(aliases, eligible_articles, ["pub_date", "published_at"]),
        page_size,
    )
    first_pages = materialize(first_pages.select("company_name", "article_id"))
    publication_cols = [
        "pub_date",
        format_time_of_day("published_at"),
        iso_instant("published_at"),
    ]
    metadata_cols = ["image", "sentiment", "shares", "wgt"]
    formatted_cols = format_article_cells(
        [
            "title",
            "lang",
            "url",
            *publication_cols,
            *metadata_cols,
            SOURCE_TITLE,
            SOURCE_RANK,
            SOURCE_COUNTRY,
        ]
    )
    enriched = first_pages.join(
        deduplicate_articles(
            sieved(eligible_articles, first_pages, ["article_id"]), *formatted_cols
        ),
        "article_id",
    )
    return enriched.select(news_columns())


def paginate_mentions(
    aliases: DataFrame, eligible_articles: DataFrame, page_size: int
) -> DataFrame:
    """Assign each mention a ``page_no`` and a ``slot_no`` within that page, both 1-based."""
    mentions = find_mentions(
        aliases, eligible_articles, ["pub_date", "published_at", "url"]
    )
    offset = col("position") - 1
    return add_row_position(mentions, ["company_name"], newest_first()).select(
        "company_name",
        "article_id",
        (floor(offset / page_size) + 1).cast("int").alias("page_no"),
        (offset % page_size + 1).cast("int").alias("slot_no"),
        "pub_date",
        "url",
    )


def count_results(
    aliases: DataFrame, eligible_articles: DataFrame, page_size: int
) -> DataFrame:
    """Count the total results and those beyond the first page for each company with at least one result."""
    return (
        find_mentions(aliases, eligible_articles, ["source_uri", "pub_date"])
        .groupBy("company_name")
        .agg(
            count("*").alias("n_articles"),
            greatest(count("*") - page_size, lit(0)).alias("n_left_out"),
            count_distinct("source_uri").alias("n_sources"),
            F.max("pub_date").alias("last_date"),
        )
    )


def rank_by_relevance(
    aliases: DataFrame, eligible_articles: DataFrame, page_size: int
) -> DataFrame:
    """Return each company's top ``page_size`` articles, ranked by title hits and then body hits.

    Names that match at the same word position, such as a short and a full name, count as one hit.
    """
    mention_keys = ["company_name", "article_id", "pub_date"]
    match_positions = (
        find_name_matches(aliases, eligible_articles, ["pub_date"])
        .select(*mention_keys, "field", "word_no")
        .distinct()
    )
    hit_counts = match_positions.groupBy(mention_keys).agg(
        *(
            count_if(col("field") == field).cast("int").alias(f"{field}_hits")
            for field in TEXT_FIELDS
        )
    )
    relevance_order = [
        desc("title_hits"),
        desc("body_hits"),
        desc("pub_date"),
        "article_id",
    ]
    ranked = top_k(hit_counts, ["company_name"], relevance_order, page_size)
    return ranked.select(
        "company_name", "article_id", "rank_no", "title_hits", "body_hits"
    )
