"""Streaming deduplication that emits only the first row for each key."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def first_deliveries(
    stream: DataFrame,
    key_columns: Sequence[str],
    watermark: tuple[str, str] | None = None,
) -> DataFrame:
    """Deduplicate on ``key_columns``. By default, keys are kept in the state store indefinitely.

    Pass a ``watermark`` such as ``("ingested_at", "2 days")`` to evict older keys. Duplicates must then
    have the same value in that column, and rows must not arrive out of order by more than the delay.
    """
    key_columns = list(key_columns)

    # Spark shuffles all duplicates of a key to the same task. Deduplicating each Arrow batch first
    # prevents a row that is delivered millions of times from stalling that task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.Table.from_batches(
                [batch.select(key_columns)]
            ).append_column("row", [np.arange(len(batch))])
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("row", "min")])["row_min"]
            yield batch.take(first_indices.combine_chunks())

    prededuplicated_df = stream.mapInArrow(deduplicate_batches, stream.schema)
    if watermark is None:
        return prededuplicated_df.dropDuplicates(key_columns)
    time_column, delay = watermark
    watermarked_df = prededuplicated_df.withColumn(
        "_arrival", col(time_column).cast("timestamp")
    ).withWatermark("_arrival", delay)
    return watermarked_df.dropDuplicates([*key_columns, "_arrival"]).drop("_arrival")
