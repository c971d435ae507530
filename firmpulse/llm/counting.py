"""Count hashed terms across a corpus in a fixed-size table (the hashing trick)."""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmpulse.llm.batches import (
    Batches,
    to_utf8_bytes,
    to_list_array,
    split_text_batches,
)

_BUCKETS_PER_SHARD = 2**12


def count_hash_buckets(
    docs: DataFrame, hash_to_buckets: Callable[[list[bytes]], np.ndarray], bits: int
) -> np.ndarray:
    """Count how often ``hash_to_buckets`` returns each of the ``2 ** bits`` buckets over the ``text`` column.

    Each task emits one partial count per non-empty bucket, so frequent words do not skew the shuffle.
    The partial counts are summed per shard and collected as float32.
    """
    n_shards = 2**bits // _BUCKETS_PER_SHARD

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(2**bits, np.int64)
        for batch in split_text_batches(batches):
            np.add.at(totals, hash_to_buckets(to_utf8_bytes(batch["text"])), 1)
        nonzero_buckets = np.flatnonzero(totals)
        shards, sizes = np.unique(
            nonzero_buckets // _BUCKETS_PER_SHARD, return_counts=True
        )
        bucket_offsets = to_list_array(
            sizes, (nonzero_buckets % _BUCKETS_PER_SHARD).astype(np.int16)
        )
        yield pa.record_batch(
            {
                "shard": shards,
                "slots": bucket_offsets,
                "counts": to_list_array(sizes, totals[nonzero_buckets]),
            }
        )

    def merge_counts(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(_BUCKETS_PER_SHARD, np.int64))
        for batch in batches:
            for shard, bucket_offsets, counts in zip(
                batch["shard"].to_pylist(), batch["slots"], batch["counts"]
            ):
                totals[shard][
                    bucket_offsets.values.to_numpy()
                ] += counts.values.to_numpy()
        if totals:
            serialized_counts = [
                total.astype("<f4").tobytes() for total in totals.values()
            ]
            yield pa.record_batch({"shard": list(totals), "counts": serialized_counts})

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "shard long, slots array<short>, counts array<long>"
    )
    bucket_counts = np.zeros((n_shards, _BUCKETS_PER_SHARD), np.float32)
    for shard, counts in (
        partial_counts_df.repartition("shard")
        .mapInArrow(merge_counts, "shard long, counts binary")
        .collect()
    ):
        bucket_counts[shard] = np.frombuffer(counts, "<f4")
    return bucket_counts.ravel()
