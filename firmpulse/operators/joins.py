"""Joins between a table with skewed keys and a lookup table with a few rows per key.

The lookup table is broadcast if its measured size allows it. Otherwise both sides are shuffled, with
the skewed keys salted across many tasks. Adaptive query execution alone is not enough: it does not
split a join that follows an aggregation on the same key, and it cannot detect that a small input
produces a huge output.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from firmpulse.operators.partitions import get_conf_bytes, get_shuffle_partitions
from firmpulse.sources.filesystem import files_within_size_limit
from firmpulse.sources.scratch import materialize

# Once decompressed, a broadcast table may be up to this many times the broadcast threshold.
_MAX_COMPRESSION_RATIO = 8
_SMALL_TABLE_DIVISOR = 64
# Salts are hash-partitioned, so several salts per partition balance the load better.
_SALTS_PER_PARTITION = 4
# The prefilter has at most this many rows of two integers (about 8 MB) and stays selective up to millions of keys.
_PREFILTER_ROWS = 2**18


def fits_broadcast(materialized: DataFrame) -> bool:
    """Return whether a materialized table, or a selection from it, is within the session's broadcast threshold.

    Parquet compresses repetitive rows very well, so the uncompressed size is also estimated unless the files are tiny.
    """
    threshold = get_conf_bytes(
        materialized.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if files_within_size_limit(materialized, threshold // _SMALL_TABLE_DIVISOR):
        return True
    row_bytes = octet_length(struct(*materialized.columns).cast("string")) + 8 * (
        len(materialized.columns) + 1
    )
    return (
        files_within_size_limit(materialized, threshold)
        and (materialized.agg(F.sum(row_bytes)).first()[0] or 0)
        <= threshold * _MAX_COMPRESSION_RATIO
    )


def sieved(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter ``rows`` to those whose join key may be in ``wanted``, using a Bloom-style bitmap.

    There are no false negatives; false positives increase with the number of keys. The fixed-size bitmap is
    broadcast, so a selective join can drop non-matching rows before the shuffle.
    The key columns must have the same types on both sides.
    """
    bucket = pmod(xxhash64(*on), lit(_PREFILTER_ROWS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash(*on), lit(64))
    )
    bitmap = wanted.groupBy(bucket.alias("_sieve_row")).agg(
        bit_or(bit_mask).alias("_sieve_bits")
    )
    might_match = (bucket == col("_sieve_row")) & (
        bit_mask.bitwiseAND(col("_sieve_bits")) != 0
    )
    return rows.join(broadcast(bitmap), might_match, "left_semi")


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that would fill more than one shuffle partition, with the number of ``_salts`` each needs.

    There cannot be more skewed keys than partitions, so the result is always safe to broadcast.
    """
    key_counts = rows.groupBy(*keys).count()
    rows_per_partition = key_counts.agg(
        F.sum("count")
    ).scalar() / get_shuffle_partitions(rows.sparkSession)
    n_salts = ceil(col("count") / rows_per_partition * _SALTS_PER_PARTITION).alias(
        "_salts"
    )
    return key_counts.select(*keys, n_salts).filter(
        col("_salts") > _SALTS_PER_PARTITION
    )


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return rows.join(lookup, list(on), how)
    key_aliases = {name: f"_their_{name}" for name in on}
    join_condition = reduce(
        and_,
        (
            col(left_key) == col(right_key)
            for left_key, right_key in key_aliases.items()
        ),
        condition,
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


class SaltedRows:
    """The skewed side of a join, with each skewed key salted in proportion to its row count.

    ``for_many_joins`` materializes the salted rows, so that repeated joins do not recompute the salts.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], for_many_joins: bool = False
    ):
        self._on = list(on)
        skewed_keys = materialize(find_skewed_keys(rows, on))
        self._frequent = None if skewed_keys.isEmpty() else broadcast(skewed_keys)
        if self._frequent is not None:
            rows = (
                materialize(self._salted(rows))
                if for_many_joins
                else self._salted(rows)
            )
        self._rows = rows

    def join(
        self, lookup: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join the rows to ``lookup``, always with a sort-merge join.

        The lookup is too large to broadcast, and broadcasting the rows would defeat the salting.
        """
        if self._frequent is None:
            return _join(self._rows, lookup.hint("merge"), self._on, how, condition)
        exploded_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
        replicated_lookup = (
            lookup.join(self._frequent, self._on, "left")
            .withColumn("_salt", exploded_salts)
            .drop("_salts")
        )
        return _join(
            self._rows,
            replicated_lookup.hint("merge"),
            [*self._on, "_salt"],
            how,
            condition,
        ).drop("_salt")

    def _salted(self, rows: DataFrame) -> DataFrame:
        # Null keys never match, but an outer join would still shuffle them all to one task.
        has_null_key = reduce(or_, map(isnull, self._on))
        n_salts = when(
            has_null_key, get_shuffle_partitions(rows.sparkSession)
        ).otherwise(col("_salts"))
        # Salting by row ID distributes even exact duplicates. Sorting first keeps the IDs stable across task retries.
        return (
            rows.join(self._frequent, self._on, "left")
            .sortWithinPartitions(when(n_salts.isNotNull(), xxhash64(*rows.columns)))
            .withColumn("_row", monotonically_increasing_id())
            .withColumn("_salt", coalesce(pmod(xxhash64("_row"), n_salts), lit(0)))
            .drop("_row", "_salts")
        )


def join_materialized(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized table, or a selection from it, on equal keys and an optional ``condition``.

    ``how`` must be an inner, left, semi or anti join. Salting scans ``rows`` twice, first to count the keys.
    Set ``costly`` to materialize ``rows`` in that case instead of recomputing them.
    """
    if fits_broadcast(lookup):
        return _join(rows, broadcast(lookup), on, how, condition)
    return SaltedRows(materialize(rows) if costly else rows, on).join(
        lookup, how, condition
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Materialize ``lookup`` so its size can be measured, then join ``rows`` to it with :func:`join_materialized`."""
    return join_materialized(rows, materialize(lookup), on, how, costly)
