"""Literal DataFrames for configuration and reports. Unlike ``createDataFrame``, they start no Python workers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small number of records and a DDL schema (``"name type, ..."``)."""
    parsed = from_json(
        lit(json.dumps(list(records))),
        f"array<struct<{schema_ddl}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .where("false")
    )
