"""Parse and format delimited lines whose schema is unknown at planning time.

``from_csv`` and ``to_csv`` require a fixed schema. Using arrays of cells instead lets a single
job handle any number of files with different headers. Cells may be double-quoted, with embedded
quotes escaped by doubling; backslashes are not escape characters.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from firmpulse.functions.columns import ColumnOrName, as_column
from firmpulse.functions.text import null_to_empty

# The only null sentinel. Empty cells, NA and N/A are treated as ordinary strings.
NULL_CELL = "nan"

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def cell_value(cell: ColumnOrName) -> Column:
    """Return the cell's value, mapping a missing cell to an empty string and only ``nan`` to null."""
    return nullif(null_to_empty(cell), lit(NULL_CELL))


def split_cells(line: ColumnOrName, delimiter: str) -> Column:
    """Split a line into an array of unquoted cells."""
    line = as_column(line)
    escaped_delimiter = re.escape(delimiter)
    cell_pattern = rf'((?:"{_QUOTED_CONTENT_PATTERN}")?[^{escaped_delimiter}]*+){escaped_delimiter}'
    raw_cells = regexp_extract_all(concat(line, lit(delimiter)), lit(cell_pattern), 1)
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, escaped_delimiter)
    )


def _unquote(cell: Column) -> Column:
    content = regexp_replace(cell, rf'^"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def quote_cell(cell: ColumnOrName, delimiter: str) -> Column:
    """Format a cell for output, quoting it only if it contains the delimiter, a quote or a line break."""
    text = null_to_empty(cell)
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quotes = (
        text.contains(delimiter)
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )
    return when(needs_quotes, quoted).otherwise(text)


def join_cells(cells: ColumnOrName, delimiter: str) -> Column:
    """Join an array of cells into a delimited line, quoting as needed."""
    return array_join(
        transform(cells, lambda cell: quote_cell(cell, delimiter)), delimiter
    )


def pad_or_truncate_cells(cells: ColumnOrName, width: ColumnOrName) -> Column:
    """Pad the array with empty strings or truncate it to exactly ``width`` cells."""
    width = as_column(width)
    return F.slice(concat(cells, array_repeat(lit(""), width)), 1, width)
