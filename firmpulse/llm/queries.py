"""Queries that apply the operators to a directory of Parquet tables, each callable as ``(spark, data_dir)``."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from firmpulse.llm import (
    decontamination,
    html_extraction,
    language_id,
    line_dedup,
    packing,
    quality,
    simhash,
    url_filter,
    vector_search,
)
from firmpulse.llm.url_filter import ALLOW, BLOCK, Rule
from firmpulse.sources.filesystem import Location

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def get_abusive_words(docs: DataFrame, data_dir: str) -> list[str]:
    """Learn abusive words from ``docs`` and the ``labels`` table, or return an empty list if the table is missing."""
    if not Location(docs.sparkSession, data_dir).exists("labels.parquet"):
        return []
    return quality.learn_abusive_words(
        docs, read_table(docs.sparkSession, data_dir, "labels")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, with a digest of the matching item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that are near-duplicates of an earlier line in the corpus."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum of its token ids."""
    segments_df = packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_file(),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts_df = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    predictions_df = language_id.identify_languages(
        docs, language_id.fit_prototypes(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule. Unmatched URLs are allowed."""
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, whether it is abusive, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(
        docs,
        quality.fit_quality_model(docs),
        abusive_words=get_abusive_words(docs, data_dir),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each ``vec_id`` divisible by ``query_every``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", vector_search.quantize_embedding("embedding").alias("vector")
    )
    return vector_search.search_top_k(
        vectors_df, vectors_df.filter(col("vec_id") % query_every == 0), k
    )
