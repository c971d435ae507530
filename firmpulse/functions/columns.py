"""Helpers that convert column names and Python values to columns."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal. ``lit`` builds long arrays element by element and cannot infer an empty array's type."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
