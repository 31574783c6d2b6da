"""Column helpers for aliasing, comparisons, lookups and aggregation."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    equal_null,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
    zeroifnull,
)


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in column_names)


def is_distinct(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~equal_null(left, right)


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def map_lookup(key: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up a string key in a small literal map, returning null if it is missing."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), key)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, value)))


def last_by(
    value: Column | str, order_by: Sequence[str], where: Column | None = None
) -> Column:
    """Aggregate to the last value by ``order_by`` (nulls sort first) among the rows matching ``where``."""
    sort_key = struct(*order_by)
    return max_by(value, sort_key if where is None else when(where, sort_key))


def first_by(value: Column | str, order_by: Sequence[str]) -> Column:
    """Aggregate to the first value by ``order_by`` (nulls sort first)."""
    return min_by(value, struct(*order_by))
