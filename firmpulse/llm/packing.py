"""Pack documents into training sequences by concatenating all tokens and splitting at a fixed length.

The first pass tokenizes each partition and computes partition-local token offsets. Prefix sums of the partition
totals convert these to global offsets, which the second pass uses to split documents into segments.
No sort or shuffle is needed, each text is tokenized once, and only the last sequence can be incomplete.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from firmpulse.llm.batches import (
    Batches,
    sizes_to_offsets,
    enumerate_runs,
    split_text_batches,
    slice_by_text_bytes,
)
from firmpulse.llm.documents import select_texts
from firmpulse.llm.tokenizing import (
    Encoder,
    to_binary_array,
    read_tokenizer_definition,
    binary_to_numpy,
)
from firmpulse.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
_TEXT_BYTES_PER_BATCH = 4 * 2**20
_SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize documents in partition order and split them into segments at sequence boundaries.

    Each ``text`` is encoded with the ``tokenizers`` file and followed by ``separator_id``; null text is treated
    as empty. A segment covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and
    is placed at ``offset`` in ``sequence_id``. ``ids`` stores its token ids as little-endian 32-bit integers.
    Every row is packed, including duplicates and rows with a null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer_definition(tokenizer_file))
    texts_df = select_texts(docs).select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("part")
    )
    tokenize = partial(_tokenize, definition=definition, separator_id=separator_id)
    # Materialize so that both passes see the same rows in the same partitions, even if tasks are retried.
    tokens_df = materialize(
        texts_df.mapInArrow(
            tokenize, "part int, doc_id long, before long, doc_tokens long, ids binary"
        )
    )

    partition_totals = (
        tokens_df.groupBy("part")
        .agg(F.sum("doc_tokens").alias("total"))
        .toArrow()
        .sort_by("part")
    )
    partition_offsets = pa.table(
        {
            "part": partition_totals["part"],
            "part_start": sizes_to_offsets(partition_totals["total"].to_numpy())[:-1],
        }
    )
    offsets_df = tokens_df.join(
        broadcast(spark.createDataFrame(partition_offsets)), "part"
    )
    offsets_df = offsets_df.select(
        "doc_id",
        (col("part_start") + col("before")).alias("before"),
        "doc_tokens",
        "ids",
    )
    return offsets_df.mapInArrow(
        partial(_split_at_sequence_boundaries, sequence_tokens=sequence_tokens),
        _SEGMENT_SCHEMA,
    )


def assemble_sequences(
    segments_df: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Aggregate segments into one training row per ``sequence_id``.

    ``ids`` holds the sequence's ``n_tokens`` token ids and is zero-padded unless ``n_tokens`` is a power of two.
    ``boundaries`` gives the ``offset`` of each segment, so that attention can be masked between documents.
    """
    segment = struct("offset", "doc_id", "start", "length", "ids")
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = when(bit_count("n_tokens") == 1, ids).otherwise(
        rpad(ids, 4 * sequence_tokens, lit(b"\0"))
    )
    boundaries = transform("pieces", lambda x: x.dropFields("ids"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        boundaries.alias("boundaries"),
    )


def _tokenize(batches: Batches, definition: Broadcast, separator_id: int) -> Batches:
    batch_offset = 0
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
        ids, ends = Encoder.of(definition.value).encode(batch["text"])
        ids = np.insert(
            ids.astype(np.promote_types(ids.dtype, np.min_scalar_type(separator_id))),
            ends,
            separator_id,
        )
        offsets = sizes_to_offsets(np.diff(ends, prepend=0) + 1)
        token_columns = {
            "before": batch_offset + offsets[:-1],
            "doc_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }
        yield pa.record_batch(
            {"part": batch["part"], "doc_id": batch["doc_id"], **token_columns}
        )
        batch_offset += len(ids)


def _split_at_sequence_boundaries(batches: Batches, sequence_tokens: int) -> Batches:
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["ids"]):
            docs = batch[row_slice]
            doc_offsets = docs["before"].to_numpy()
            doc_tokens = docs["doc_tokens"].to_numpy()
            first_sequence_id = doc_offsets // sequence_tokens
            doc_idx, segment_idx = enumerate_runs(
                (doc_offsets + doc_tokens - 1) // sequence_tokens
                - first_sequence_id
                + 1
            )
            sequence_id = first_sequence_id[doc_idx] + segment_idx
            global_start = np.maximum(
                doc_offsets[doc_idx], sequence_id * sequence_tokens
            )
            length = (
                np.minimum(
                    (doc_offsets + doc_tokens)[doc_idx],
                    (sequence_id + 1) * sequence_tokens,
                )
                - global_start
            )
            bytes_per_id = pc.binary_length(docs["ids"])[0].as_py() // doc_tokens[0]
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_idx),
                    "start": global_start - doc_offsets[doc_idx],
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "sequence_id": sequence_id,
                    "offset": global_start % sequence_tokens,
                    "ids": to_binary_array(
                        binary_to_numpy(docs["ids"], f"<u{bytes_per_id}").astype("<u4"),
                        sizes_to_offsets(length),
                    ),
                }
            )
