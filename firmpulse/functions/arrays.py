"""Helpers for array columns within a single document, applied before the array is exploded."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    element_at,
    reverse,
    size,
    transform,
    when,
)


def take_while_valid(
    elements: Column, is_invalid: Callable[[Column], Column]
) -> Column:
    """Return the elements that precede the first invalid one."""
    first_invalid_pos = array_position(
        array_append(transform(elements, is_invalid), True), True
    )
    return F.slice(elements, 1, (first_invalid_pos - 1).cast("int"))


def deduplicate_by_key(elements: Column, key: str) -> Column:
    """Deduplicate by the field ``key``, keeping each key's last element in order of first occurrence."""
    keys = elements[key]
    distinct_keys = array_distinct(keys)

    def find_last_by_key(key_value: Column) -> Column:
        return element_at(
            elements, -array_position(reverse(keys), key_value).cast("int")
        )

    return when(
        size(distinct_keys) < size(keys), transform(distinct_keys, find_last_by_key)
    ).otherwise(elements)
