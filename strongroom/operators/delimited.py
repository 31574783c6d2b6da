"""Parse lines of unquoted delimited text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, nullif, nvl, size, split, when
from pyspark.sql.types import ArrayType, DataType, DateType, StringType, StructType

from strongroom.functions.text import parse_date_strict


def parse_lines(
    df: DataFrame,
    line_col: str,
    schema: StructType,
    delimiter: str,
    list_delimiter: str = ",",
) -> DataFrame:
    """Parse each line into the typed columns of ``schema`` and add a ``problem`` column, null for valid lines.

    The first schema field is the key. ``problem`` reports the first failed check, in order: ``empty``,
    ``field_count``, ``header``, ``no_key``, then ``bad_<type>`` for a failed cast. Values are not trimmed.
    Only string and array fields may be empty, in which case they are null. All fields of an invalid line are null.
    """
    parts = col("_parts")
    raw_values = [nullif(get(parts, i), lit("")) for i in range(len(schema))]
    values = {
        field.name: _cast_field(text, field.dataType, list_delimiter)
        for field, text in zip(schema, raw_values)
    }
    parse_error = (
        when(nvl(line_col, lit("")) == "", "empty")
        .when(size(parts) != len(schema), "field_count")
        .when(raw_values[0] == schema[0].name, "header")
        .when(raw_values[0].isNull(), "no_key")
    )
    for field in schema:
        if not isinstance(field.dataType, (StringType, ArrayType)):
            parse_error = parse_error.when(
                values[field.name].isNull(), f"bad_{field.dataType.typeName()}"
            )
    return (
        df.withColumn("_parts", _split_on_literal(col(line_col), delimiter))
        .withColumn("problem", parse_error)
        .withColumns(
            {
                name: when(col("problem").isNull(), value)
                for name, value in values.items()
            }
        )
        .drop("_parts")
    )


def _cast_field(text: Column, data_type: DataType, list_delimiter: str) -> Column:
    if isinstance(data_type, DateType):
        return parse_date_strict(text)
    return (
        _split_on_literal(text, list_delimiter)
        if isinstance(data_type, ArrayType)
        else text
    ).try_cast(data_type)


def _split_on_literal(text: Column, delimiter: str) -> Column:
    return split(
        text, "".join(char if char.isalnum() else "\\" + char for char in delimiter)
    )
