"""Read and write text files as DataFrames of ``file_name``, ``is_header``, ``line_text`` and ``line_no``.

This lets one job process any number of files with different headers, and split a large file
across many tasks. ``line_no`` increases monotonically within a file but may have gaps.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sort_array,
    struct,
    url_decode,
    when,
    xxhash64,
)

from firmpulse.sources.filesystem import Location, TemporaryFolder
from firmpulse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Spark's readers skip hidden files and cannot open a file with a colon in its name.
HIDDEN_OR_INVALID_NAME_PATTERN = r"^[._]|:"

_SAFE_FILE_NAME_PATTERN = r"^(?!\.\.?\z)[^/\\\x00]+\z"
_MAX_NAME_BYTES = 255
_CODECS = {"gz": "gzip", "bz2": "bzip2"}
_BLOCK_KEY = ["file_id", "block_start"]


def from_numbered_lines(numbered_df: DataFrame) -> DataFrame:
    """Convert lines numbered per file to the standard line schema, flagging line 1 as the header."""
    return numbered_df.select(
        "file_name", (col("line_no") == 1).alias("is_header"), "line_text", "line_no"
    )


def read_lines(
    spark: SparkSession, path: str, quoted_breaks: bool = False
) -> DataFrame:
    """Read the files under ``path`` as one row per line. A bare carriage return is not a line separator.

    With ``quoted_breaks``, neither is a line feed inside double quotes, unless the file has an unclosed quote.
    """

    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_key, offsets = None, 0
        for batch in batches:
            block_keys = np.stack([batch[name].to_numpy() for name in _BLOCK_KEY], 1)
            starts = [
                0,
                *np.flatnonzero((block_keys[1:] != block_keys[:-1]).any(axis=1)) + 1,
            ]
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                chunk = batch[start:end]
                offsets = offsets if np.array_equal(prev_key, block_keys[start]) else 0
                counts = offsets + np.cumsum(
                    [np.ones(len(chunk), np.int64), chunk["is_odd"].to_numpy()], axis=1
                )
                prev_key = block_keys[start]
                offsets = counts[:, -1:]
                yield chunk.append_column("n_lines", pa.array(counts[0])).append_column(
                    "n_odd", pa.array(counts[1])
                )

    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    raw_df = (
        spark.read.text(path, lineSep="\n")
        .filter(~col("_metadata.file_name").contains(":"))
        .select(
            file_name.alias("file_name"),
            col("value").alias("line_text"),
            xxhash64("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block_start"),
            (n_quotes % 2 if quoted_breaks else lit(0)).alias("is_odd"),
        )
    )
    lines = raw_df.mapInArrow(
        add_running_counts,
        f"{', '.join(map(' '.join, raw_df.dtypes))}, n_lines bigint, n_odd bigint",
    )
    lines = lines.withColumn("line_no", col("block_start") + col("n_lines"))
    lines = _merge_multiline_records(lines, raw_df) if quoted_breaks else lines
    return from_numbered_lines(
        lines.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))
    )


def _merge_multiline_records(lines: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Merge the lines of each quoted multiline record, including records that span file blocks.

    A record runs from one line with an odd number of quotes to the next. A first pass counts those
    lines per block, so the file does not have to be read sequentially by a single task.
    """
    file_window = Window.partitionBy("file_id")
    n_odd = F.sum("in_block")
    blocks = raw_df.groupBy(_BLOCK_KEY).agg(F.sum("is_odd").alias("in_block"))
    blocks = blocks.withColumns(
        {
            "up_to": n_odd.over(file_window.orderBy("block_start")),
            "in_file": n_odd.over(file_window),
        }
    )
    blocks = materialize(
        blocks.filter((col("in_file") > 0) & (col("in_file") % 2 == 0))
    )
    if blocks.isEmpty():
        return lines

    running_odd_count = col("up_to") - col("in_block") + col("n_odd")
    record_no = when(
        (col("is_odd") == 1) | (running_odd_count % 2 == 1), ceil(running_odd_count / 2)
    )
    # Small enough to broadcast: one row per input block, i.e. per task.
    tagged_df = lines.join(broadcast(blocks), _BLOCK_KEY, "left").withColumn(
        "record_no", record_no
    )
    tagged_df = materialize(
        tagged_df.select("file_id", "file_name", "record_no", "line_no", "line_text")
    )
    text = array_join(
        sort_array(collect_list(struct("line_no", "line_text")))["line_text"], "\n"
    )
    records = (
        tagged_df.dropna(subset="record_no")
        .groupBy("file_id", "file_name", "record_no")
        .agg(F.min("line_no"), text)
    )
    return tagged_df.filter(isnull("record_no")).union(records)


def publish_files(headers: DataFrame, records: DataFrame, folder: str) -> list[str]:
    """Write one named file to ``folder`` for each row of ``headers``, overwriting any existing file.

    Both DataFrames have ``file_name`` and ``line_text``. Names that would escape the directory or that the file
    system rejects are skipped, logged and returned. Extensions such as ``.gz`` select the compression codec.

    All writes go through Hadoop with the cluster's credentials. Part files are written and compressed in
    parallel. Only concatenating them is serial, and that is delegated to the file system where supported.
    """
    target = Location(headers.sparkSession, folder)
    file_name = col("file_name")
    rejected_names = []
    codec_by_extension = create_map(
        *(lit(value) for pair in _CODECS.items() for value in pair)
    )
    codec = coalesce(
        codec_by_extension[regexp_extract(file_name, r"\.(\w+)\z", 1)], lit("none")
    ).alias("codec")
    is_allowed = file_name.rlike(_SAFE_FILE_NAME_PATTERN) & (
        octet_length(file_name) <= _MAX_NAME_BYTES
    )
    file_key = sha1(file_name).alias("file_key")
    # Collecting is acceptable because each file needs a file system call from the driver anyway.
    files = headers.select(
        file_name, file_key, codec, is_allowed.alias("is_allowed")
    ).collect()
    lines = headers.select(file_name, "line_text", lit(0).alias("section"))
    lines = lines.union(records.select(file_name, "line_text", lit(1)))

    with TemporaryFolder(target, "_staging") as staging:
        for compression in {file.codec for file in files}:
            staged_df = lines.filter(codec == compression).select(
                file_key, "section", "line_text"
            )
            writer = staged_df.write.partitionBy("file_key", "section")
            writer.text(f"{staging.path}/{compression}", compression=compression)
        for file in files:
            parts_dir = staging / f"{file.codec}/file_key={file.file_key}"
            if not (
                file.is_allowed
                and _try_move(parts_dir.joined_parts(), target, file.file_name)
            ):
                log.warning(
                    "Not published: %s cannot hold a file named %r",
                    folder,
                    file.file_name,
                )
                rejected_names.append(file.file_name)
    return rejected_names


def _try_move(file: Location, folder: Location, name: str) -> bool:
    try:
        file.move_to(folder.child(name))
    except (IllegalArgumentException, Py4JJavaError) as error:
        # Only an invalid name is specific to this file. Anything else is a storage failure and must propagate.
        if not isinstance(error, IllegalArgumentException) and "InvalidPath" not in str(
            error
        ):
            raise
        return False
    return True
