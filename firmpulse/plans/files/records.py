"""Parse CSV lines into records, using each file's own header.

Files without a header and empty lines are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    col,
    get,
    lit,
    size,
)

from firmpulse.functions.delimited import split_cells
from firmpulse.operators.joins import lookup_join
from firmpulse.operators.partitions import ensure_parallelism
from firmpulse.sources.csv_files import CsvLayout


def parse_file_headers(lines: DataFrame, delimiter: str) -> DataFrame:
    """Return each file's ``header`` as an array of column names."""
    return lines.filter("is_header").select(
        "file_name", split_cells("line_text", delimiter).alias("header")
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    return ensure_parallelism(
        lines.filter(~col("is_header") & (col("line_text") != ""))
    )


def parse_records(
    lines: DataFrame,
    layout: CsvLayout,
    complete_files_only: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse data lines into ``file_name``, the ``keep`` columns and the layout's columns.

    Layout columns are matched by header name, regardless of position. Missing cells are treated as empty.
    """
    column_indices = array(
        *(array_position("header", name).cast("int") - 1 for name in layout.columns)
    )
    indices_by_file = parse_file_headers(lines, layout.delimiter).select(
        "file_name", column_indices.alias("places")
    )
    if complete_files_only:
        indices_by_file = indices_by_file.filter(array_min("places") >= 0)

    rows = lookup_join(filter_data_lines(lines), indices_by_file, ["file_name"])
    rows = rows.withColumn("cells", split_cells("line_text", layout.delimiter))
    cells = (
        get("cells", col("places")[index]).alias(name)
        for index, name in enumerate(layout.columns)
    )
    return rows.select("file_name", *keep, *cells).select(
        "file_name", *keep, *layout.values()
    )


def find_incomplete_files(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the files whose header lacks any layout column, with their ``missing_columns``."""
    missing = array_except(lit(list(layout.columns)), "header").alias("missing_columns")
    return (
        parse_file_headers(lines, layout.delimiter)
        .select("file_name", missing)
        .filter(size("missing_columns") > 0)
    )
