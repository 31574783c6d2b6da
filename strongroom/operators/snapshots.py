"""Operators for a series of full snapshots, in which a missing key is treated as deleted.

Rows are first deduplicated by key and snapshot, so window partitions are bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    get,
    lag,
    lead,
    posexplode,
    sort_array,
    when,
    zeroifnull,
)

from strongroom.control import CONTROL, ControlColumns
from strongroom.functions.columns import as_flag, is_distinct, sum_where
from strongroom.operators.keyed import RunningMax


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct dates in ``date_col``, each with the ``previous_day`` and ``next_day`` in the data."""
    return (
        df.agg(sort_array(collect_set(date_col)).alias("_days"))
        .select("_days", posexplode("_days").alias("_at", date_col))
        .select(
            date_col,
            get("_days", col("_at") - 1).alias("previous_day"),
            get("_days", col("_at") + 1).alias("next_day"),
        )
    )


def check_completeness(
    df: DataFrame, key_cols: Sequence[str], date_col: str, max_drop_ratio: float = 0.5
) -> DataFrame:
    """Return each snapshot's ``key_count`` and the number of keys ``added`` and ``dropped`` since the previous one.

    A snapshot is flagged as ``suspect`` if it dropped more than ``max_drop_ratio`` of the previous snapshot's keys.
    """
    last_seen_counts_df = (
        df.dropna(subset=list(key_cols))
        .select(*key_cols, date_col)
        .distinct()
        .select(
            date_col,
            lag(date_col)
            .over(Window.partitionBy(*key_cols).orderBy(date_col))
            .alias("_last_seen"),
        )
        .groupBy(date_col, "_last_seen")
        .count()
    )
    current_count = col("key_count")
    retained_count = col("_kept")
    prev_count = lag("key_count", default=0).over(Window.orderBy(date_col))
    return (
        build_calendar(df, date_col)
        .join(last_seen_counts_df, date_col, "left")
        .groupBy(date_col)
        .agg(
            zeroifnull(F.sum("count")).alias("key_count"),
            sum_where(col("_last_seen") == col("previous_day"), col("count")).alias(
                "_kept"
            ),
        )
        .select(
            date_col,
            current_count,
            (current_count - retained_count).alias("added"),
            (prev_count - retained_count).alias("dropped"),
            (prev_count - retained_count > max_drop_ratio * prev_count).alias(
                "suspect"
            ),
        )
    )


def build_snapshot_versions(
    staged_df: DataFrame,
    calendar_df: DataFrame,
    key_col: str,
    date_col: str,
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Collapse each run of consecutive snapshots with the same key and checksum into one version row.

    ``staged_df`` has one row per key and snapshot, and ``calendar_df`` comes from ``build_calendar``. Each version
    has a ``from_date``, an exclusive ``to_date`` and an ``end_reason``: changed or absent.
    """
    key_window = Window.partitionBy(key_col).orderBy(date_col)
    prev_seen = lag(date_col).over(key_window)
    next_seen = lead(date_col).over(key_window)
    differs_from_prev = is_distinct(
        control.checksum, lag(control.checksum).over(key_window)
    )
    differs_from_next = is_distinct(
        control.checksum, lead(control.checksum).over(key_window)
    )
    is_latest_snapshot = col("next_day").isNull()
    return (
        # The calendar has one small row per date, so it is safe to broadcast.
        staged_df.join(broadcast(calendar_df), date_col)
        .withColumns(
            {
                "_starts": prev_seen.isNull()
                | is_distinct(prev_seen, "previous_day")
                | differs_from_prev,
                "end_reason": when(is_latest_snapshot, None)
                .when(is_distinct(next_seen, "next_day"), "absent")
                .when(differs_from_next, "changed"),
            }
        )
        .withColumn(
            "from_date",
            RunningMax(when(col("_starts"), col(date_col))).over(key_window),
        )
        .where(is_latest_snapshot | col("end_reason").isNotNull())
        .withColumns(
            {"to_date": col("next_day"), control.flag: as_flag(is_latest_snapshot)}
        )
        .drop(date_col, "previous_day", "next_day", "_starts")
    )
