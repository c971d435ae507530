"""CSV layouts, readers and writers for manually maintained lists and published snapshots."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from firmpulse.functions.dates import iso_date
from firmpulse.functions.delimited import cell_value, quote_cell
from firmpulse.functions.numbers import (
    format_price,
    plain_decimal,
    swap_decimal_separator,
    whole_number,
)

Conversion = Callable[[str], Column]


@dataclass(frozen=True)
class CsvLayout:
    """The layout of a CSV file with a header row. Columns are strings unless they have a parser."""

    delimiter: str
    columns: tuple[str, ...]
    parsers: Mapping[str, Conversion] = field(default_factory=dict)
    formatters: Mapping[str, Conversion] = field(default_factory=dict)

    @property
    def header(self) -> str:
        return self.delimiter.join(self.columns)

    def values(self) -> list[Column]:
        """Return expressions that parse raw string cells into typed columns."""
        return [
            self.parsers.get(name, cell_value)(name).alias(name)
            for name in self.columns
        ]

    def cells(self) -> list[Column]:
        """Return expressions that format typed columns as string cells."""
        return [
            self.formatters.get(name, col)(name).cast("string").alias(name)
            for name in self.columns
        ]

    def line(self) -> Column:
        """Return an expression that serializes string cells into a CSV record."""
        return concat_ws(
            self.delimiter, *(quote_cell(name, self.delimiter) for name in self.columns)
        )


# Delimiters and column names of files that are maintained manually or consumed by other systems.
COMPANY_LIST = CsvLayout(";", ("Company_Name", "Company_ID"))
ALIAS_LIST = CsvLayout(
    ",", ("Company_Name", "Alternative_Company_Name_1", "Alternative_Company_Name_2")
)
BLACKLIST = CsvLayout(",", ("Source_URI",))
SYMBOLS_FILE = CsvLayout(
    ",",
    (
        "Company_Name",
        "Company_ID",
        "Stock_Name",
        "Stock_Symbol",
        "Stock_Region",
        "Stock_Currency",
    ),
)
QUOTES_FILE = CsvLayout(
    ";",
    (
        "Company_Name",
        "Company_ID",
        "Stock_Symbol",
        "Date",
        "Stock_price",
        "Volume",
        "Stock_Region",
        "Stock_Currency",
    ),
    parsers={
        "Date": iso_date,
        "Stock_price": lambda cell: plain_decimal(swap_decimal_separator(cell)),
        "Volume": lambda cell: whole_number(swap_decimal_separator(cell)),
    },
    formatters={"Stock_price": format_price},
)
NEWS_FILE = CsvLayout(
    ",",
    (
        "Company_Name",
        "Title",
        "Language",
        "URL",
        "Date",
        "Time",
        "publishedAt",
        "Image",
        "Sentiment",
        "Shares",
        "Article_Weight",
        "Source",
        "Source_Rank",
        "Source_Location",
    ),
)

# Spark's defaults would escape with backslashes, trim cells and quote a leading '#'.
_DIALECT = {
    "header": True,
    "escape": '"',
    "comment": "\0",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_cells(
    spark: SparkSession, path: str, layout: CsvLayout, exact_header: bool = False
) -> DataFrame:
    """Read the layout's columns by name as raw strings. Cells may contain line breaks.

    All files must have the same header; use :mod:`firmpulse.sources.line_files` for mixed headers.
    ``exact_header`` requires the header to match the layout, which avoids an extra read to infer column names.
    """
    reader = spark.read.options(
        **_DIALECT, sep=layout.delimiter, multiLine=True, enforceSchema=False
    )
    schema = (
        ", ".join(f"`{name}` string" for name in layout.columns)
        if exact_header
        else None
    )
    return reader.csv(path, schema=schema).select(*layout.columns)


def read_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read a list or a snapshot without type inference, so IDs keep their leading zeros."""
    return read_cells(spark, path, layout).select(layout.values())


def write_csv(df: DataFrame, path: str, layout: CsvLayout) -> None:
    """Write a new directory of part files, each with a header. Nulls are written as empty cells."""
    writer = df.select(layout.cells()).write
    writer.options(**_DIALECT, sep=layout.delimiter, emptyValue="", lineSep="\n").csv(
        path
    )
