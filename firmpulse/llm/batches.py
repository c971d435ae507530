"""Helpers for processing Arrow batches with NumPy, using size-bounded slices to limit memory on long texts."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20
# Added to each text's size so that the byte limit also caps the number of rows per slice.
_ROW_OVERHEAD_BYTES = 64
MAX_SLICE_ROWS = SLICE_BYTES // _ROW_OVERHEAD_BYTES


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive run lengths, return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive items into slices that exceed ``target_size`` by at most their last item."""
    start_indices = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*start_indices, len(sizes)])]


def slice_by_text_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        target_bytes,
    )


def split_text_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches so that each has about ``target_bytes`` bytes in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_bytes(batch["text"], target_bytes)
    )


def coalesce_batches(batches: Batches, min_rows: int) -> Batches:
    """Concatenate consecutive batches until they reach ``min_rows`` rows. The last batch may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, with nulls as empty byte strings."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(sizes: np.ndarray, values: object) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), pa.array(values)
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing about ``target_bytes`` bytes per call."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in slice_by_text_bytes(texts, target_bytes)
            ]
        )

    return arrow_udf(apply_in_slices, result_type)(text)
