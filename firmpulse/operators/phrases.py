"""Find every occurrence of many phrases in many texts, using only equi-joins.

Joining texts to phrases on the first word would pair each "United" in a text with every phrase
that starts with it. Instead, a small broadcast filter maps each word to the *lengths* of the phrases
that start with it. An n-gram of each such length is extracted and looked up as a whole. The work
per word is bounded by the number of distinct lengths, and the full texts are not shuffled for the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    lit,
    pmod,
    posexplode_outer,
    size,
    split,
    struct,
    substring_index,
    xxhash64,
)

from firmpulse.functions.text import words
from firmpulse.operators.joins import SaltedRows, fits_broadcast, sieved
from firmpulse.operators.partitions import ensure_parallelism
from firmpulse.sources.scratch import materialize

# Maximum number of filter rows, regardless of the number of phrases. With 64 signature bits per row,
# the filter stays selective up to tens of millions of first words; a collision only costs an extra lookup.
FILTER_BUCKETS = 2**21
MAX_FILTER_BYTES = 64 * 2**20


def _bucket(word: Column, n_buckets: int) -> Column:
    return pmod(xxhash64(word), lit(n_buckets))


def _signature_bit(word: Column) -> Column:
    return pmod(F.hash(word), lit(64))


class PhraseIndex:
    """An index of entries whose ``phrase`` column is normalized by :func:`firmpulse.functions.text.phrase`."""

    def __init__(self, entries: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES):
        self.entries = materialize(entries)
        self._is_small = fits_broadcast(self.entries)
        self._n_buckets = FILTER_BUCKETS
        self._filter = (
            self._first_word_filter()
            if self._is_small
            else self._stored_filter(max_filter_bytes)
        )

    def _stored_filter(self, max_bytes: int) -> DataFrame:
        """Materialize the filter, reducing the number of buckets until it is small enough to broadcast."""
        while True:
            word_filter = materialize(self._first_word_filter())
            n_bytes = word_filter.agg(F.sum(56 + 4 * size("_lengths"))).first()[0] or 0
            if n_bytes <= max_bytes or self._n_buckets == 1:
                return word_filter
            self._n_buckets = max(1, min(self._n_buckets // 2, max_bytes // 64))

    def _first_word_filter(self) -> DataFrame:
        first_word = substring_index("phrase", " ", 1)
        signature = call_function(
            "shiftleft", lit(1).cast("bigint"), _signature_bit(first_word)
        )
        return self.entries.groupBy(
            _bucket(first_word, self._n_buckets).alias("_bucket")
        ).agg(
            bit_or(signature).alias("_signature"),
            collect_set(size(split("phrase", " "))).alias("_lengths"),
        )

    def find(
        self, documents: DataFrame, fields: Sequence[str], keep: Sequence[str]
    ) -> DataFrame:
        """Return one row per entry and occurrence of its phrase in any of the text ``fields``.

        Each row has the document's ``keep`` columns, the ``field``, the ``word_no`` at which the
        phrase starts, and the entry's columns.
        """
        return self.look_up(self.candidates(documents, fields, keep))

    def look_up(self, candidates: DataFrame) -> DataFrame:
        """Join the candidates to the entries on ``phrase``. This is the second stage of :meth:`find`."""
        if self._is_small:
            return candidates.join(broadcast(self.entries), "phrase")
        prefiltered = materialize(sieved(candidates, self.entries, ["phrase"]))
        return SaltedRows(prefiltered, ["phrase"]).join(self.entries)

    def candidates(
        self, documents: DataFrame, fields: Sequence[str], keep: Sequence[str]
    ) -> DataFrame:
        """Extract the n-grams that may match a phrase. This is the first stage of :meth:`find` and supports streaming."""
        texts = array(
            *(
                struct(lit(name).alias("field"), col(name).alias("_text"))
                for name in fields
            )
        )
        # posexplode_outer stops the optimizer from tokenizing the text again just to filter out empty arrays.
        tokens = (
            ensure_parallelism(documents)
            .select(*keep, inline(texts))
            .select(*keep, "field", words("_text").alias("_words"))
            .select("*", posexplode_outer("_words").alias("word_no", "_word"))
        )
        word = col("_word")
        ngram = F.slice("_words", col("word_no") + 1, col("_length"))
        return (
            tokens.join(
                broadcast(self._filter),
                _bucket(word, self._n_buckets) == col("_bucket"),
            )
            .filter(bit_get("_signature", _signature_bit(word)) == 1)
            .withColumn("_length", explode("_lengths"))
            .filter(col("word_no") + col("_length") <= size("_words"))
            .select(*keep, "field", "word_no", concat_ws(" ", ngram).alias("phrase"))
        )
