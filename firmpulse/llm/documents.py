"""Document keys and join helpers that tolerate null or duplicate IDs and arbitrary extra columns.

A document is identified by its ``doc_id`` and ``text``; rows that match on both are duplicates. Documents
are ordered by ID with nulls last, and ties are broken by a hash of the text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from firmpulse.operators.joins import fits_broadcast
from firmpulse.operators.partitions import prepare_for_python_udf

DOCUMENT_KEY = ["doc_order", "doc_hash"]
_NULL_ID_SORT_KEY = 2**63 - 1


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, partitioned so that Python UDFs can use all cores."""
    return prepare_for_python_udf(docs.select("doc_id", "text"))


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"carried_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore exactly the columns of ``docs`` on a DataFrame derived from ``alias_passthrough_columns(docs)``."""
    return df.select(alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def keyed(docs: DataFrame) -> DataFrame:
    """Add the two ``DOCUMENT_KEY`` columns, which are never null."""
    sort_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY))
    return docs.withColumns({"doc_order": sort_key, "doc_hash": xxhash64("text")})


def join_documents(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Deduplicate documents and join them to a materialized table with one row per ``DOCUMENT_KEY``.

    The texts are shuffled once. Duplicates are dropped map-side before the shuffle, so they cannot cause skew.
    """
    if fits_broadcast(decisions):
        return (
            keyed(docs)
            .join(broadcast(decisions), DOCUMENT_KEY, how)
            .dropDuplicates(DOCUMENT_KEY)
        )
    return (
        keyed(docs)
        .dropDuplicates(DOCUMENT_KEY)
        .join(decisions.hint("merge"), DOCUMENT_KEY, how)
    )
