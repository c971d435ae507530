"""Helpers for order-independent row comparison and for running the library's SQL statements in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    normalized = (
        value.normalize() if isinstance(value, Decimal) else value for value in row
    )
    exact_values = [
        repr(value) for value in normalized if not isinstance(value, float | None)
    ]
    return (
        exact_values,
        [value for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same multiset of rows, within floating-point tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str | Path, may_be_empty: bool = False
) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert rows or may_be_empty, "Two empty results prove nothing"
    assert result.columns == columns
    assert_same_rows(result, rows)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[column + 1] + 1,
                    previous_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]
