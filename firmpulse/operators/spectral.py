"""Spectral embeddings of the columns of a large sparse matrix, without forming the dense or Gram matrix.

Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011): each column has a low-dimensional vector,
and each iteration multiplies these by the matrix and then by its transpose. Rows are stored in blocks, and a vector
is shuffled once per block that contains its column rather than once per entry. Only small square matrices of the
vector width are collected to the driver, so the number of rows and columns is not limited.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from firmpulse.operators.joins import lookup_join
from firmpulse.operators.partitions import prepare_for_python_udf
from firmpulse.sources.scratch import materialize, materialize_steps

STEPS = 4
BLOCK_ENTRIES = 2**22
_EPSILON = 1e-10


def compute_column_embeddings(
    entries: DataFrame,
    n_dimensions: int,
    steps: int = STEPS,
    weights: DataFrame | None = None,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return an embedding (``position``) for each ``column``, such that inner products approximate co-occurrence.

    ``entries`` holds a positive ``value`` per ``row`` and ``column``, and each row's ``stratum``. The baseline shared
    by the rows of a stratum, in proportion to their sums, is subtracted, as is the diagonal of the Gram matrix.

    ``column`` may be an array of columns that each receive the value. Values for the same cell are summed.
    ``weights``, if given, must have a ``weight`` for every ``column``, by which its values are multiplied.
    """
    spark = entries.sparkSession
    width = 2 * n_dimensions
    matrix = _BlockMatrix(entries, block_entries)
    if weights is None:
        weights = (
            matrix.slots.select("column").distinct().withColumn("weight", lit(1.0))
        )
    weights = weights.select("column", "weight")
    schema = f"{matrix.column_field}, stratum {dict(entries.dtypes)['stratum']}, mass double, own double"
    totals = matrix.map_blocks(weights, _compute_block_totals, schema).groupBy(
        "column", "stratum"
    )
    totals = materialize(
        totals.agg(F.sum("mass").alias("mass"), F.sum("own").alias("own"))
    )
    random_vector = array(*(xxhash64(lit(i), "column") / 2.0**63 for i in range(width)))
    columns = (
        totals.groupBy("column")
        .agg(F.sum("own").alias("own"))
        .join(weights, "column")
        .withColumn("probe", random_vector)
    )

    for step in range(steps):
        if step:
            orthonormalizer = _scaled_top_eigenvectors(
                _inner_products(columns, "image", width), width
            )
            columns = columns.withColumn(
                "probe", _multiply_by_matrix("image", orthonormalizer)
            ).drop("image")
        columns = materialize_steps(
            spark, partial(_with_gram_product, columns, matrix, totals, width)
        )
    projection = _scaled_top_eigenvectors(
        _inner_products(columns, "probe", width), n_dimensions
    )
    return columns.select(
        "column", _multiply_by_matrix("image", projection).alias("position")
    )


class _BlockMatrix:
    """A sparse matrix stored in blocks of whole rows. Each column has a block-local index, its ``slot``."""

    def __init__(self, entries: DataFrame, block_entries: int):
        if not isinstance(entries.schema["column"].dataType, ArrayType):
            entries = entries.withColumn("column", array("column"))
        entries = entries.filter(size("column") > 0).select(
            "row", "stratum", "column", col("value").cast("double")
        )
        dtypes = dict(entries.dtypes)
        self.column_field = (
            f"column {entries.schema['column'].dataType.elementType.simpleString()}"
        )
        schema = f"""
            block {dtypes["row"]}, row_no int, stratum {dtypes["stratum"]}, value double, slots binary,
            slot int, {self.column_field}"""
        sorted_entries = (
            prepare_for_python_udf(entries)
            .repartition("row")
            .sortWithinPartitions("row")
        )
        blocks = materialize(
            sorted_entries.mapInArrow(
                partial(_split_into_blocks, block_entries=block_entries), schema
            )
        )
        self._parts = blocks.filter(isnull("slot")).drop("slot", "column")
        self.slots = blocks.filter(isnotnull("slot")).select("block", "slot", "column")

    def map_blocks(
        self,
        columns: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's packed entries (its parts) and its ``columns``, sorted by slot."""

        def apply_sorted(parts: pa.Table, block_columns: pa.Table) -> pa.Table:
            return func(parts, block_columns.sort_by("slot"))

        block_columns = self.slots.join(columns, "column").withColumnRenamed(
            "block", "for_block"
        )
        return (
            self._parts.groupBy("block")
            .cogroup(block_columns.groupBy("for_block"))
            .applyInArrow(apply_sorted, schema)
        )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_entries: int
) -> Iterator[pa.RecordBatch]:
    """Split row-sorted entries into blocks, flushing at a row boundary once ``block_entries`` have accumulated."""
    buffered, n_buffered = [], 0
    for batch in batches:
        last_row_start = pc.index(batch["row"], batch["row"][-1]).as_py()
        if (
            last_row_start
            and n_buffered + len(batch["column"].flatten()) >= block_entries
        ):
            yield from _pack_block(
                pa.Table.from_batches([*buffered, batch[:last_row_start]])
            )
            buffered = []
            n_buffered = 0
            batch = batch[last_row_start:]
        buffered.append(batch)
        n_buffered += len(batch["column"].flatten())
    if buffered:
        yield from _pack_block(pa.Table.from_batches(buffered))


def _pack_block(entries: pa.Table) -> list[pa.RecordBatch]:
    """Encode a block, keyed by its first row, as its packed entries (parts) followed by its slot-to-column mapping."""
    encoded_columns = (
        pc.list_flatten(entries["column"]).combine_chunks().dictionary_encode()
    )
    n_slots = len(encoded_columns.dictionary)
    slots = encoded_columns.indices.to_numpy().astype(np.min_scalar_type(n_slots))
    byte_offsets = (
        np.append(0, np.cumsum(pc.list_value_length(entries["column"]).to_numpy()))
        * slots.itemsize
    )
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(slots)]
    parts = {
        "row_no": entries["row"].combine_chunks().dictionary_encode().indices,
        "stratum": entries["stratum"].combine_chunks(),
        "value": entries["value"].combine_chunks(),
        "slots": pa.Array.from_buffers(pa.binary(), len(entries), buffers),
    }
    columns = {
        "slot": np.arange(n_slots, dtype=np.int32),
        "column": encoded_columns.dictionary,
    }
    block = pa.concat_tables(
        [pa.table(parts), pa.table(columns)], promote_options="default"
    )
    return block.add_column(
        0, "block", pa.repeat(entries["row"][0], len(block))
    ).to_batches()


def _unpack_slots(parts: pa.Table, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated slots of all parts and the number of slots in each part."""
    slot_dtype = np.min_scalar_type(n_slots)
    slots = np.frombuffer(b"".join(parts["slots"].to_pylist()), slot_dtype).astype(
        np.int64
    )
    return slots, pc.binary_length(parts["slots"]).to_numpy() // slot_dtype.itemsize


def _compute_block_totals(parts: pa.Table, columns: pa.Table) -> pa.Table:
    """Per column and stratum, sum the weighted values times their row totals (``mass``) and their squares (``own``)."""
    n_slots = len(columns)
    part_row = parts["row_no"].to_numpy().astype(np.int64)
    slots, lengths = _unpack_slots(parts, n_slots)
    cell_ids, cell_idx = np.unique(
        np.repeat(part_row, lengths) * n_slots + slots, return_inverse=True
    )
    row, slot = np.divmod(cell_ids, n_slots)
    value = (
        np.bincount(cell_idx, np.repeat(parts["value"].to_numpy(), lengths))
        * columns["weight"].to_numpy()[slot]
    )

    strata = parts["stratum"].combine_chunks().dictionary_encode()
    stratum_by_row = np.zeros(len(parts), np.int64)
    stratum_by_row[part_row] = strata.indices.to_numpy()
    groups = pa.array(stratum_by_row[row] * n_slots + slot).dictionary_encode()
    group_idx, (stratum, slot) = groups.indices.to_numpy(), np.divmod(
        groups.dictionary.to_numpy(), n_slots
    )
    sums = {
        "mass": np.bincount(group_idx, value * np.bincount(row, value)[row]),
        "own": np.bincount(group_idx, value**2),
    }
    return pa.table(
        {
            "column": columns["column"].take(slot),
            "stratum": strata.dictionary.take(stratum),
            **sums,
        }
    )


def _multiply_block(parts: pa.Table, columns: pa.Table) -> pa.Table:
    """Multiply the ``probe`` vectors by the weighted block and then by its transpose."""
    slots, lengths = _unpack_slots(parts, len(columns))
    row = parts["row_no"].to_numpy()
    value = parts["value"].to_numpy()
    offsets = np.cumsum(lengths) - lengths
    weight = columns["weight"].to_numpy()
    products = []
    for probe in (
        pc.list_flatten(columns["probe"]).to_numpy().reshape(len(columns), -1).T
    ):
        row_sums = np.bincount(
            row, value * np.add.reduceat((weight * probe)[slots], offsets)
        )
        products.append(
            weight * np.bincount(slots, np.repeat(value * row_sums[row], lengths))
        )
    return pa.table(
        {
            "column": columns["column"].combine_chunks(),
            "vector": _to_list_array(np.column_stack(products)),
        }
    )


def _with_gram_product(
    columns: DataFrame, matrix: _BlockMatrix, totals: DataFrame, width: int
) -> DataFrame:
    """Add ``image``: the Gram matrix, minus its diagonal and the stratum baselines, times the ``probe`` vectors."""
    columns = materialize(columns)
    products = matrix.map_blocks(
        columns.drop("own"),
        _multiply_block,
        f"{matrix.column_field}, vector array<double>",
    )
    by_stratum = totals.drop("own").join(columns, "column").groupBy("stratum")
    baseline = by_stratum.agg(
        _weighted_sum("mass", "probe", width).alias("vector"),
        F.sum("mass").alias("all_mass"),
    )
    baseline = lookup_join(totals, baseline, ["stratum"]).withColumn(
        "factor", -col("mass") / col("all_mass")
    )
    contributions = products.withColumn("factor", lit(1.0)).unionByName(
        baseline.select("column", "vector", "factor")
    )
    images = contributions.groupBy("column").agg(
        _weighted_sum("factor", "vector", width).alias("image")
    )
    return images.join(columns, "column").withColumn(
        "image", _subtract_scaled("image", col("own"), "probe", width)
    )


def _weighted_sum(weight_col: str, vector_col: str, width: int) -> Column:
    return expr(
        f"array({', '.join(f'sum({weight_col} * {vector_col}[{i}])' for i in range(width))})"
    )


def _subtract_scaled(
    vector_col: str, factor: Column, other_col: str, width: int
) -> Column:
    return array(
        *(col(vector_col)[i] - factor * col(other_col)[i] for i in range(width))
    )


def _inner_products(columns: DataFrame, vector_col: str, width: int) -> np.ndarray:
    """Return the outer product of ``vector_col`` and ``image``, summed over all matrix columns."""
    products = np.zeros((width, width))
    components = columns.select(
        "image", posexplode(vector_col).alias("place", "component")
    )
    for index, sums in (
        components.groupBy("place")
        .agg(_weighted_sum("component", "image", width))
        .collect()
    ):
        products[index] = sums
    return products


def _scaled_top_eigenvectors(products: np.ndarray, n_components: int) -> np.ndarray:
    """Return the leading eigenvectors, each divided by the square root of its eigenvalue.

    Eigenvectors with a negative or negligible eigenvalue are set to zero.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(products)
    eigenvalues = np.where(
        eigenvalues > _EPSILON * np.abs(eigenvalues).max(), eigenvalues, np.inf
    )
    return (eigenvectors / np.sqrt(eigenvalues))[:, -n_components:]


def _multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    def multiply(vectors: pa.Array) -> pa.Array:
        return _to_list_array(
            vectors.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        )

    return arrow_udf(multiply, "array<double>")(vector_col)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(
        pa.list_(pa.float64())
    )
