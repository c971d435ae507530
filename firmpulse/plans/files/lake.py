"""Copy semicolon-delimited extracts with any schema to the data lake as comma-delimited files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from firmpulse.functions.delimited import pad_or_truncate_cells, join_cells, split_cells
from firmpulse.operators.joins import join_materialized
from firmpulse.plans.files.records import filter_data_lines, parse_file_headers
from firmpulse.sources.line_files import (
    HIDDEN_OR_INVALID_NAME_PATTERN,
    publish_files,
    read_lines,
)
from firmpulse.sources.scratch import materialize


def copy_to_lake(
    lines: DataFrame,
    lake_dir: str,
    source_delimiter: str = ";",
    lake_delimiter: str = ",",
) -> DataFrame:
    """Publish each file to ``lake_dir`` under its original name, and return the lines the lake then contains.

    Cells are copied verbatim, without type inference or trimming. Records are padded or truncated to the
    width of their header. Lines are read back from the lake, except for files that Spark's readers cannot open.
    """
    headers = materialize(parse_file_headers(lines, source_delimiter))
    header_widths = headers.select("file_name", size("header").alias("width"))
    cells = pad_or_truncate_cells(split_cells("line_text", source_delimiter), "width")
    records = join_materialized(filter_data_lines(lines), header_widths, ["file_name"])
    headers = headers.select(
        "file_name", lit(True), join_cells("header", lake_delimiter).alias("line_text")
    )
    records = records.select(
        "file_name", lit(False), join_cells(cells, lake_delimiter).alias("line_text")
    )
    rejected_files = publish_files(headers, records, lake_dir)

    lake_lines = read_lines(lines.sparkSession, lake_dir).drop("line_no")
    is_unreadable = col("file_name").rlike(HIDDEN_OR_INVALID_NAME_PATTERN) & ~col(
        "file_name"
    ).isin(rejected_files)
    if headers.filter(is_unreadable).isEmpty():
        return lake_lines
    return lake_lines.union(headers.union(records).filter(is_unreadable))
