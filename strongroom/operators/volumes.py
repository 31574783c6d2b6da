"""Daily load volume metrics and anomaly detection.

The first aggregation leaves one row per table and day, which bounds the size of every window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    nvl,
    percentile,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
)

from strongroom.control import CONTROL, ControlColumns
from strongroom.functions.times import date_of

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def compute_daily_volumes(
    df: DataFrame, table_cols: Sequence[str], control: ControlColumns = CONTROL
) -> DataFrame:
    """Return ``rows_loaded`` per ``load_date`` for each table identified by ``table_cols``."""
    return df.groupBy(*table_cols, date_of(control.load_time).alias("load_date")).agg(
        count("*").alias("rows_loaded")
    )


def compute_growth(
    df: DataFrame,
    table_cols: Sequence[str],
    key_col: str,
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return daily volumes with ``new_keys``, cumulative ``total_rows`` and the ``days_since_previous`` load."""
    new_keys_df = (
        df.dropna(subset=key_col)
        .groupBy(*table_cols, key_col)
        .agg(F.min(date_of(control.load_time)).alias("load_date"))
        .groupBy(*table_cols, "load_date")
        .agg(count("*").alias("new_keys"))
    )
    date_window = Window.partitionBy(*table_cols).orderBy("load_date")
    return (
        compute_daily_volumes(df, table_cols, control)
        .join(new_keys_df, [*table_cols, "load_date"], "left")
        .fillna({"new_keys": 0})
        .withColumn("total_rows", F.sum("rows_loaded").over(date_window))
        .withColumn(
            "days_since_previous",
            datediff("load_date", lag("load_date").over(date_window)),
        )
    )


@dataclass(frozen=True)
class VolumeModel:
    """Models expected volume as a slowly changing level multiplied by a day-of-week factor.

    Both are medians, which makes the model robust to the anomalies it detects. A load is flagged only if both
    its ratio to the expected volume *and* its ``score``, a robust z-score, cross their thresholds. The ratio
    avoids false positives on ordinary busy days, and the score avoids them on small tables, where ratios are noisy.
    """

    partial_ratio: float = 0.6
    doubled_ratio: float = 1.75
    least_score: float = 4.0
    level_days: int = 14

    def judge(self, volumes_df: DataFrame, table_cols: Sequence[str]) -> DataFrame:
        """Assign a ``verdict`` to each day from a table's first load to the latest load of any table.

        The first load is a full load, so it is classified as ``initial`` and excluded from the model. Other days
        are ``missing``, ``partial``, ``doubled`` or ``normal``. Days without a load are returned only if a load
        was expected.
        """
        table_window = Window.partitionBy(*table_cols)
        weekday_window = Window.partitionBy(*table_cols, weekday("load_date"))
        rolling_window = table_window.orderBy("load_date").rowsBetween(
            -self.level_days, self.level_days
        )
        actual = col("rows_loaded")
        expected = col("expected_rows")
        score = col("score")
        incremental_rows = when(~col("_initial"), actual)
        residual = (incremental_rows - expected) / sqrt(expected + 1)
        verdict = (
            when(col("_initial"), "initial")
            .when((score <= -self.least_score) & (actual == 0), "missing")
            .when(
                (score <= -self.least_score)
                & (actual <= self.partial_ratio * expected),
                "partial",
            )
            .when(
                (score >= self.least_score) & (actual >= self.doubled_ratio * expected),
                "doubled",
            )
            .otherwise("normal")
        )
        return (
            _fill_missing_days(volumes_df, table_cols)
            .withColumn("_usual", _median(incremental_rows, weekday_window))
            .withColumn(
                "_level",
                _median(try_divide(incremental_rows, "_usual"), rolling_window),
            )
            .withColumn(
                "expected_rows",
                when(~col("_initial"), col("_usual") * nvl("_level", lit(1))),
            )
            # Counts have at least Poisson variance, under which the residuals have a standard deviation of 1.
            .withColumn(
                "_scatter",
                greatest(
                    _MAD_TO_SIGMA * _median(F.abs(residual), table_window), lit(1)
                ),
            )
            .withColumn("score", residual / col("_scatter"))
            .select(
                *table_cols,
                "load_date",
                actual,
                expected,
                score,
                verdict.alias("verdict"),
            )
            .where((actual > 0) | (col("verdict") == "missing"))
        )


def _fill_missing_days(volumes_df: DataFrame, table_cols: Sequence[str]) -> DataFrame:
    load_date = col("load_date")
    date_window = Window.partitionBy(*table_cols).orderBy("load_date")
    gap_end = coalesce(
        date_sub(lead(load_date).over(date_window), 1),
        volumes_df.agg(F.max(load_date)).scalar(),
    )
    return (
        volumes_df.withColumns(
            {
                "_quiet_until": gap_end,
                "_initial": lag(load_date).over(date_window).isNull(),
            }
        )
        .withColumn("_day", explode(sequence(load_date, "_quiet_until")))
        .select(
            *table_cols,
            when(col("_day") == load_date, col("rows_loaded"))
            .otherwise(0)
            .alias("rows_loaded"),
            col("_day").alias("load_date"),
            "_initial",
        )
    )


def _median(value: Column, window: WindowSpec) -> Column:
    return percentile(value, 0.5).over(window)
