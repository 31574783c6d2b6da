"""Detect changes between a staged batch and its target without loading the batch.

A source row *matches* the target's current rows with equal ``keys``; a null in any key column matches
nothing. Two matching rows *differ* if both have a checksum and the checksums are unequal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from strongroom.control import CONTROL, ControlColumns
from strongroom.functions.columns import all_not_null, alias_columns, sum_where
from strongroom.operators.joins import lookup_join, many_to_many_join, anti_join
from strongroom.operators.rows import union_all
from strongroom.sources.scratch import materialize


def checksum_range(checksum: Column | str) -> dict[str, Column]:
    """Return the min and max checksum aggregates required by ``differs_from_range``."""
    return {"_lowest": F.min(checksum), "_highest": F.max(checksum)}


def differs_from_range(checksum: str) -> Column:
    """Return true if the checksum differs from any value aggregated by ``checksum_range``, else false or null."""
    return (col(checksum) != col("_lowest")) | (col(checksum) != col("_highest"))


def current_rows(
    satellite_df: DataFrame, control: ControlColumns = CONTROL
) -> DataFrame:
    """Return the rows whose current flag is exactly 1."""
    return satellite_df.where(col(control.flag) == 1)


def new_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    in_scope: Column,
    sub_keys: Sequence[str] = (),
) -> DataFrame:
    """Return source rows with no ``in_scope`` target match on ``keys`` and ``sub_keys``, adding a ``reason``.

    The reason is ``null_key`` if any of ``keys`` is null, ``unseen`` if the target has no row with these ``keys``,
    or ``out_of_scope`` if such rows exist only under other systems, flags or sub-keys.
    """
    join_keys = [*keys, *sub_keys]
    is_matched = col("_matched")
    target_keys_df = target_df.groupBy(*join_keys).agg(
        bool_or(in_scope.eqNullSafe(True)).alias("_matched")
    )
    unmatched_df = lookup_join(source_df, target_keys_df, join_keys).where(
        ~is_matched.eqNullSafe(True)
    )
    if sub_keys:
        parent_keys_df = (
            target_keys_df.select(*keys).distinct().withColumn("_matched", lit(False))
        )
        unmatched_df = lookup_join(
            unmatched_df.drop("_matched"), parent_keys_df, keys, like=source_df
        )
    reason = (
        when(~all_not_null(keys), "null_key")
        .when(is_matched.isNull(), "unseen")
        .otherwise("out_of_scope")
    )
    return unmatched_df.withColumn("reason", reason).drop("_matched")


def changed_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return each differing pair as its ``keys`` plus the full rows in ``staged`` and ``current`` structs.

    Source rows are joined to their key's distinct checksums first, and only mismatches are joined to the full
    rows. This avoids a join explosion when a key has many duplicates on both sides.
    """
    staged_df = source_df.select(
        *keys, col(control.checksum).alias("_new"), struct("*").alias("staged")
    )
    superseded_df = materialize(superseded_rows(target_df, source_df, keys, control))
    current_df = superseded_df.select(
        *keys, col(control.checksum).alias("_old"), struct("*").alias("current")
    )
    changed_df = many_to_many_join(
        staged_df, current_df.select(*keys, "_old").distinct(), keys
    ).where(col("_new") != col("_old"))
    return many_to_many_join(
        materialize(changed_df), current_df, [*keys, "_old"]
    ).select(*keys, "staged", "current")


def superseded_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return the current rows that differ from at least one source row."""
    range_aggs = checksum_range(control.checksum)
    staged_ranges_df = source_df.groupBy(*keys).agg(*alias_columns(range_aggs))
    matched_df = lookup_join(
        current_rows(target_df, control), staged_ranges_df, keys, "inner"
    )
    return matched_df.where(differs_from_range(control.checksum)).drop(*range_aggs)


def find_absent_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return the current rows that have no match in the source."""
    return anti_join(current_rows(target_df, control), source_df, keys)


def find_ambiguous_keys(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return keys that are duplicated in the source and differ from a current row, making the load ambiguous.

    The result includes per-key counts of ``staged_rows``, distinct ``staged_checksums`` and ``current_rows``.
    """
    is_staged = col("_staged")
    checksum = col(control.checksum)
    staged = when(is_staged, checksum)
    current = when(~is_staged, checksum)
    return (
        _union_current_and_staged(
            current_rows(target_df, control), source_df, keys, control
        )
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count_if(is_staged).alias("staged_rows"),
            count_distinct(staged).alias("staged_checksums"),
            count_if(~is_staged).alias("current_rows"),
            (
                (F.min(staged) != F.max(current)) | (F.max(staged) != F.min(current))
            ).alias("_differs"),
        )
        .where(col("_differs") & (col("staged_rows") > 1))
        .drop("_differs")
    )


def load_metrics(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str] = (),
    expires: Column | bool = False,
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Compute dry-run row counts for a satellite load, overall or grouped by a subset of the key columns.

    ``expires`` is true where the source is a full snapshot, and may reference the key columns. All metrics are
    derived from row counts per key and checksum, so no join is needed.
    """
    checksum = control.checksum
    # Add a placeholder row per group so that groups with only closed rows are still reported.
    placeholder_dfs = [target_df.select(*group_by).distinct()] if group_by else []
    checksum_counts_df = (
        union_all(
            [
                _union_current_and_staged(
                    current_rows(target_df, control), source_df, keys, control
                ),
                *placeholder_dfs,
            ]
        )
        .groupBy(*keys, checksum)
        .agg(
            count_if("_staged").alias("staged"),
            count_if(~col("_staged")).alias("current"),
        )
    )

    staged = col("staged")
    current = col("current")
    is_comparable = all_not_null([*keys, checksum])
    is_shared = is_comparable & (staged > 0) & (current > 0)
    key_counts_df = checksum_counts_df.groupBy(*keys).agg(
        *[
            struct(
                F.sum(side).alias("rows"),
                sum_where(is_comparable, col(side)).alias("comparable"),
                sum_where(is_shared, col(side)).alias("shared"),
                count_if(is_comparable & (col(side) > 0)).alias("checksums"),
            ).alias(side)
            for side in ("staged", "current")
        ],
        sum_where(is_shared, _count_pairs(staged, current)).alias("equal_pairs"),
    )

    is_matched = all_not_null(keys) & (staged["rows"] > 0) & (current["rows"] > 0)
    superseded_count = _count_differing_rows(current, staged)
    totals_df = key_counts_df.groupBy(*group_by).agg(
        sum_where(~is_matched, staged["rows"]).alias("new_rows"),
        sum_where(
            is_matched,
            _count_pairs(staged["comparable"], current["comparable"])
            - col("equal_pairs"),
        )
        .cast("long")
        .alias("changed_rows"),
        sum_where(
            is_matched, staged["rows"] - _count_differing_rows(staged, current)
        ).alias("unchanged_rows"),
        sum_where(is_matched, superseded_count).alias("superseded_rows"),
        sum_where(~is_matched & expires, current["rows"]).alias("expired_rows"),
        (count_if((superseded_count > 0) & (staged["rows"] > 1)) > 0).alias(
            "would_refuse"
        ),
    )
    count_cols = [
        "new_rows",
        "changed_rows",
        "unchanged_rows",
        "superseded_rows",
        "expired_rows",
    ]
    modified_count = sum(col(name) for name in count_cols if name != "unchanged_rows")
    return totals_df.select(
        *group_by, *count_cols, modified_count.alias("modified"), "would_refuse"
    )


def _union_current_and_staged(
    current_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    control: ControlColumns,
) -> DataFrame:
    sides = {False: current_df, True: source_df}
    return union_all(
        df.select(*keys, control.checksum, lit(is_staged).alias("_staged"))
        for is_staged, df in sides.items()
    )


def _count_differing_rows(counts: Column, other_counts: Column) -> Column:
    """Count a key's rows on one side that differ from at least one row on the other side."""
    return (
        when(other_counts["checksums"] == 0, 0)
        .when(other_counts["checksums"] == 1, counts["comparable"] - counts["shared"])
        .otherwise(counts["comparable"])
    )


def _count_pairs(left_count: Column, right_count: Column) -> Column:
    """Multiply two row counts as decimals, since the product can overflow 64 bits for a hot key."""
    return left_count.cast("decimal(18,0)") * right_count.cast("decimal(18,0)")
