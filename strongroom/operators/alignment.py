"""Source-to-target column mapping and schema alignment."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from strongroom.errors import SchemaMismatchError
from strongroom.functions.columns import quoted

ColumnMatchMode = Literal["name", "position"]


def map_columns(
    source: Sequence[str],
    target: Sequence[str],
    key: str | None = None,
    source_key: str | None = None,
    by: ColumnMatchMode = "name",
) -> dict[str, str]:
    """Return a mapping from source column names to target column names.

    When matching by name, ``source_key`` maps to ``key`` if the source has no ``key`` column. Missing or extra
    columns raise an error: filling a missing checksum with nulls, for example, would hide every change.
    """
    if len(set(source)) < len(source):
        raise SchemaMismatchError(f"the source repeats a column name: {list(source)}")
    if key is not None and (key not in target or (source_key or key) not in source):
        raise SchemaMismatchError(
            f"the source needs the key column {source_key or key} and the target {key}"
        )
    if by == "position":
        if len(source) != len(target):
            raise SchemaMismatchError(
                f"the source has {len(source)} columns and the target {len(target)}"
            )
        return dict(zip(source, target))
    if by != "name":
        raise ValueError(
            f"columns are paired by 'name' or by 'position', not by {by!r}"
        )

    mapping = {
        name: key if name == source_key and key not in source else name
        for name in source
    }
    missing = [name for name in target if name not in mapping.values()]
    extra = [name for name, target_name in mapping.items() if target_name not in target]
    if missing or extra:
        raise SchemaMismatchError(
            f"the source lacks the columns {missing} and has the extra columns {extra}"
        )
    return mapping


def align_columns(
    source: DataFrame,
    schema: StructType,
    key: str | None = None,
    source_key: str | None = None,
    by: ColumnMatchMode = "name",
) -> DataFrame:
    """Rename, reorder and cast the source columns to match ``schema``. See ``map_columns`` for the mapping rules."""
    mapping = map_columns(source.columns, schema.names, key, source_key, by)
    if list(mapping) != list(mapping.values()):
        source = source.toDF(*mapping.values())
    if source.dtypes == [
        (column.name, column.dataType.simpleString()) for column in schema
    ]:
        return source
    return source.select(
        *[
            col(quoted(column.name)).cast(column.dataType).alias(column.name)
            for column in schema.toNullable()
        ]
    )


def align_to_schema(
    source: DataFrame,
    schema: StructType,
    key: str,
    source_key: str | None,
    by: ColumnMatchMode,
) -> tuple[DataFrame, str]:
    """Align the source for a load and return it along with the name of its key column after alignment.

    This is the target's key column unless the load specification matches on one column and populates another.
    """
    mapping = map_columns(source.columns, schema.names, key, source_key, by)
    return (
        align_columns(source, schema, key, source_key, by),
        mapping[source_key or key],
    )
