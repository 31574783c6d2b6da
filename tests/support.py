"""Helpers for comparing results and inspecting plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from strongroom.jobs.wallet import SCHEMAS
from strongroom.operators.skew import HOT_KEY_SETTING

# Treat every key with more than two rows as a hot key and split its rows across many partitions.
ALL_KEYS_HOT = {
    HOT_KEY_SETTING: "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Map DuckDB type names to Spark's where they differ. Unlike Spark, DuckDB widens integer sums to HUGEINT.
_SPARK_TYPES = {
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, since duplicates matter in vault tables but row order does not."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def run_sql(data_dir: str | Path, sql: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a DuckDB query on the wallet tables and return its schema (column name to Spark type) and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return dict(zip(result.columns, spark_types, strict=True)), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    expected_schema, expected_rows = run_sql(data_dir, sql)
    actual = to_multiset(df)
    expected = to_multiset(expected_rows)
    assert df.dtypes == list(
        expected_schema.items()
    ), f"columns are {df.dtypes}, not {expected_schema}"
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:3]}, unexpected {list(actual - expected)[:3]}"


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the data files in a directory, including those no table references."""
    return set(Path(directory).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
