"""Skew-aware window calculations per key.

A plain window sends all rows of a key to one task. ``KeyedRows`` does that only for non-skewed keys.
Hot keys are range-partitioned into consecutive slices. The window is evaluated within each slice, and a
one-row summary per slice carries state across slice boundaries. Both paths produce exact results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from strongroom.functions.columns import is_distinct, alias_columns
from strongroom.operators.rows import deduplicate_by_key
from strongroom.operators.skew import HotKeys
from strongroom.session import get_shuffle_partitions
from strongroom.sources.scratch import materialize

_SLICE_COLUMN = "_slice"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class WindowScan(ABC):
    """A window calculation over a key's ordered rows that can be resumed across slices."""

    value: Column | str

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Evaluate over a window that contains all rows of the key."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice into the state that other slices need."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the state carried into a slice from the summaries of the key's other slices."""

    @abstractmethod
    def resume(self, window: WindowSpec, carried_state: Column) -> Column:
        """Evaluate over a window that contains one slice, continuing from ``carried_state``."""


class Lag(WindowScan):
    """The previous row's value, or null for the first row."""

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)

    def resume(self, window: WindowSpec, carried_state: Column) -> Column:
        return when(lag(lit(True)).over(window), self.over(window)).otherwise(
            carried_state
        )


class Lead(WindowScan):
    """The next row's value, or null for the last row."""

    def over(self, window: WindowSpec) -> Column:
        return lead(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)

    def resume(self, window: WindowSpec, carried_state: Column) -> Column:
        return when(lead(lit(True)).over(window), self.over(window)).otherwise(
            carried_state
        )


class RunningCount(WindowScan):
    """The number of rows that meet a condition, up to and including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return count_if(self.value).over(_cumulative_window(window))

    def summary(self, sort_key: Column) -> Column:
        return count_if(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_before(summary_window))

    def resume(self, window: WindowSpec, carried_state: Column) -> Column:
        return self.over(window) + zeroifnull(carried_state)


class RunningMax(WindowScan):
    """The maximum value up to and including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(_cumulative_window(window))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.max(summary).over(_before(summary_window))

    def resume(self, window: WindowSpec, carried_state: Column) -> Column:
        return greatest(self.over(window), carried_state)


class LastNonNull(WindowScan):
    """The last non-null value up to and including the current row (forward fill)."""

    def over(self, window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(_cumulative_window(window))

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(isnotnull(self.value), sort_key))

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(_before(summary_window))

    def resume(self, window: WindowSpec, carried_state: Column) -> Column:
        return coalesce(self.over(window), carried_state)


@dataclass(frozen=True)
class KeyedRows:
    """Rows grouped by ``keys``, with null treated as a regular key value.

    ``order`` is ascending with nulls first. Rows of the same key that tie on ``order`` must be duplicates.
    Rows of non-skewed keys are shuffled once, and all later steps reuse that partitioning.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        like: DataFrame | None = None,
    ) -> KeyedRows:
        """Group ``df`` by key, eagerly detecting hot keys in ``df`` or in the cheaper proxy DataFrame ``like``."""
        hot_keys = HotKeys.find(df if like is None else like, keys)
        if not hot_keys:
            return cls(keys, order, df.repartition(*keys), None)
        return cls(
            keys,
            order,
            df.where(~hot_keys.is_hot).repartition(*keys),
            df.where(hot_keys.is_hot),
        )

    def transform(self, func: Transform) -> KeyedRows:
        """Apply a projection, filter or aggregation that preserves the key columns."""
        return self._each(func, func)

    def where(self, condition: Column | str) -> KeyedRows:
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, columns: dict[str, Column]) -> KeyedRows:
        return self.transform(lambda df: df.withColumns(columns))

    def without_copies(self) -> KeyedRows:
        """Deduplicate the rows. Duplicates are adjacent in the sort order that the windows already require."""
        sort_key = struct(*self.order)
        dedup_keys = [*self.keys, *self.order]
        is_first = is_distinct(
            sort_key,
            lag(sort_key).over(Window.partitionBy(*self.keys).orderBy(*self.order)),
        )
        return self._each(
            lambda df: df.withColumn("_is_first", is_first)
            .where("_is_first")
            .drop("_is_first"),
            lambda df: deduplicate_by_key(df, dedup_keys),
        )

    def with_totals(self, **totals: Column) -> KeyedRows:
        """Add per-key aggregates to every row."""
        key_window = Window.partitionBy(*self.keys)
        return self._each(
            lambda df: df.withColumns(
                {name: total.over(key_window) for name, total in totals.items()}
            ),
            lambda df: _join_summaries(
                df, df.groupBy(*self.keys).agg(*alias_columns(totals)), self.keys
            ),
        )

    def scan(self, apart: str | None = None, **scans: WindowScan) -> KeyedRows:
        """Add ordered window calculations, partitioned by key and the optional boolean column ``apart``."""
        group_cols = [*self.keys, apart] if apart else [*self.keys]
        window = Window.partitionBy(*group_cols).orderBy(*self.order)
        return self._each(
            lambda df: df.withColumns(
                {name: scan.over(window) for name, scan in scans.items()}
            ),
            lambda df: _scan_slices(
                _assign_slice_ids(df, [*self.keys, *self.order]),
                group_cols,
                self.order,
                scans,
            ),
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(_SLICE_COLUMN))
        )

    def _each(self, ordinary_fn: Transform, hot_fn: Transform) -> KeyedRows:
        return replace(
            self,
            ordinary=ordinary_fn(self.ordinary),
            hot=None if self.hot is None else hot_fn(self.hot),
        )


def _assign_slice_ids(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition the rows and assign slice IDs, unless an earlier scan already did.

    Spark resamples range boundaries for every job, so the slices are materialized before they are read twice.
    """
    if _SLICE_COLUMN not in df.columns:
        df = df.repartitionByRange(*sort_cols).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    return materialize(df)


def _scan_slices(
    df: DataFrame, keys: list[str], order: Sequence[str], scans: dict[str, WindowScan]
) -> DataFrame:
    slice_keys = [*keys, _SLICE_COLUMN]
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    carry_exprs = {
        name: scan.carry(col(name), summary_window) for name, scan in scans.items()
    }
    carried_state_df = (
        df.groupBy(*slice_keys)
        .agg(
            *[scan.summary(struct(*order)).alias(name) for name, scan in scans.items()]
        )
        .select(*slice_keys, struct(*alias_columns(carry_exprs)).alias("_carried"))
    )
    partitioned_df = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), _SLICE_COLUMN
    )
    return (
        _join_summaries(partitioned_df, carried_state_df, slice_keys)
        .withColumns(
            {
                name: scan.resume(slice_window, col("_carried")[name])
                for name, scan in scans.items()
            }
        )
        .drop("_carried")
    )


def _join_summaries(
    df: DataFrame, summaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Attach the summaries with a null-safe left join.

    The broadcast size is bounded for any input: there is one summary per hot key or slice, there are fewer
    hot keys than hash buckets used to detect them, and there are no more slices than shuffle partitions.
    """
    join_key = struct(*keys)
    broadcast_df = broadcast(summaries_df.withColumn("_group", join_key).drop(*keys))
    return df.join(broadcast_df, join_key == col("_group"), "left").drop("_group")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
