"""Entity resolution for the manually maintained company lists: name matching and company grouping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from firmpulse.functions.columns import ColumnOrName, as_column
from firmpulse.functions.text import is_usable, phrase
from firmpulse.operators.components import connected_components, build_star_edges
from firmpulse.operators.edit_distance import edit_distance_join
from firmpulse.operators.joins import lookup_join
from firmpulse.plans.news.mentions import ALIAS_COLUMNS
from firmpulse.sources.scratch import materialize


def fuzzy_match_names(
    aliases: DataFrame, companies: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each name in the alias list to the closest company name by case-insensitive edit distance.

    ``n_tied`` counts the candidates at that distance. Ties prefer an identical name, then the first in sort order.
    Most names match exactly, so only the remainder go through the edit distance join.
    """

    def select_distinct_names(df: DataFrame, output_col: str) -> DataFrame:
        valid_rows = df.filter(is_usable("company_name"))
        return valid_rows.select(
            col("company_name").alias(output_col), lower("company_name").alias("text")
        ).distinct()

    alias_names = select_distinct_names(aliases, "alias_name")
    company_names = select_distinct_names(companies, "matched_name")
    unmatched = (
        alias_names.join(company_names, "text", "left_anti").select("text").distinct()
    )
    fuzzy_pairs = edit_distance_join(
        unmatched, company_names.select("text").distinct(), max_distance
    )
    fuzzy_matches = fuzzy_pairs.join(
        company_names.withColumnRenamed("text", "right_text"), "right_text"
    ).select("matched_name", col("left_text").alias("text"), "distance")
    candidates = alias_names.join(
        company_names.withColumn("distance", lit(0)).unionByName(fuzzy_matches),
        "text",
        "left",
    )

    tie_breaker = struct(col("matched_name") != col("alias_name"), "matched_name")
    return (
        candidates.groupBy("alias_name", "distance")
        .agg(
            F.min(tie_breaker)["matched_name"].alias("matched_name"),
            count("matched_name").alias("n_tied"),
        )
        .groupBy("alias_name")
        .agg(F.min(struct("distance", "matched_name", "n_tied")).alias("best"))
        .select("alias_name", "best.matched_name", "best.distance", "best.n_tied")
    )


def group_linked_companies(
    companies: DataFrame, tracked_symbols: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Group companies into connected components linked by shared IDs, stock symbols or alternative names."""

    def extract_match_keys(
        df: DataFrame, key_type: str, column: str, value: ColumnOrName
    ) -> DataFrame:
        value = when(is_usable(column) & (as_column(value) != ""), as_column(value))
        match_key = concat(lit(f"{key_type}:"), value)
        return df.filter(is_usable("company_name")).select(
            col("company_name").alias("node"), match_key.alias("trait")
        )

    match_keys = extract_match_keys(companies, "id", "company_id", "company_id")
    match_keys = match_keys.union(
        extract_match_keys(tracked_symbols, "id", "company_id", "company_id")
    )
    match_keys = match_keys.union(
        extract_match_keys(tracked_symbols, "symbol", "stock_symbol", "stock_symbol")
    )
    for alias_col in ALIAS_COLUMNS:
        match_keys = match_keys.union(
            extract_match_keys(aliases, "name", alias_col, phrase(alias_col))
        )
    match_keys = materialize(match_keys.distinct())

    components = connected_components(
        build_star_edges(match_keys.filter(isnotnull("trait")), ["trait"])
    )
    members = match_keys.select("node").distinct().join(components, "node", "left")
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], "left").select(
        col("node").alias("company_name"),
        coalesce("group_name", "node").alias("group_name"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
