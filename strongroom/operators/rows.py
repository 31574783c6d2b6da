"""Helpers for unioning DataFrames and selecting one row per key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import first, lit, struct

from strongroom.functions.columns import first_by, last_by, quoted

# Used instead of the core count while an autoscaling cluster is still small.
_MAX_COALESCED_PARTITIONS = 4000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union like ``union_all``, prepending a ``label_col`` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce to at most about one partition per core, without a shuffle.

    Use this for aggregates with large partial results, such as sketches. Each task emits one per group, and a
    very large table has so many tasks that merging the partial results would become the bottleneck.
    """
    return df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, _MAX_COALESCED_PARTITIONS)
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, sorting nulls first. Map-side aggregation avoids hot-key skew."""
    return _select_row_per_key(df, keys, lambda row: last_by(row, order))


def get_earliest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, sorting nulls first."""
    return _select_row_per_key(df, keys, lambda row: first_by(row, order))


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with equal keys are duplicates. Non-key columns are not compared."""
    return _select_row_per_key(df, keys, first)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    return (
        df.groupBy(*keys)
        .agg(agg_fn(struct(*value_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )
