"""Query the version history produced by loads.

Loads store no end dates, so validity periods are derived from version order: load time, then record id.
Each versioned *entity* is identified by a list of columns starting with the hash key. Rows with a null
hash key belong to no entity, while null is treated as a regular value in the other columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from strongroom.control import CONTROL, ControlColumns
from strongroom.functions.columns import as_flag, is_distinct, last_by
from strongroom.functions.times import date_of, timestamp_ntz_literal
from strongroom.operators.changes import current_rows
from strongroom.operators.keyed import Lead, KeyedRows, LastNonNull, Lag, RunningCount
from strongroom.operators.rows import get_earliest_rows, get_latest_rows, union_all


def compute_validity_periods(
    satellite_df: DataFrame,
    entity_keys: Sequence[str],
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return deduplicated versions with a 1-based ``version_no``, ``valid_from`` and exclusive ``valid_to``."""
    versions_df = satellite_df.dropna(subset=entity_keys[0]).select(
        *entity_keys, *control.version_order
    )
    return (
        KeyedRows.of(versions_df, entity_keys, control.version_order)
        .without_copies()
        .scan(version_no=RunningCount(lit(True)), valid_to=Lead(control.load_time))
        .rows()
        .select(
            control.record_id,
            *entity_keys,
            "version_no",
            F.col(control.load_time).alias("valid_from"),
            "valid_to",
        )
    )


def get_versions_as_of(
    satellite_df: DataFrame,
    entity_keys: Sequence[str],
    as_of: datetime,
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return each entity's latest version at or before ``as_of``, with ``later_versions`` and ``changed_since``."""
    order_by = control.version_order
    loaded_by_cutoff = F.col(control.load_time) <= timestamp_ntz_literal(as_of)
    versions_df = satellite_df.dropna(subset=entity_keys[0]).select(
        *entity_keys, *order_by, control.checksum
    )
    aggs = [
        last_by(
            struct(*order_by, control.checksum), order_by, where=loaded_by_cutoff
        ).alias("_then"),
        count_if(~loaded_by_cutoff).alias("later_versions"),
        last_by(control.checksum, order_by).alias("_now"),
    ]
    return (
        KeyedRows.of(versions_df, entity_keys, order_by)
        .without_copies()
        .transform(lambda df: df.groupBy(*entity_keys).agg(*aggs))
        .rows()
        .where(F.col("_then").isNotNull())
        .withColumn(
            "changed_since", is_distinct(F.col("_then")[control.checksum], "_now")
        )
        .select(*entity_keys, "_then.*", "later_versions", "changed_since")
    )


def get_current_versions(
    satellite_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return the attributes of each key's current row, using the latest loaded if several are current."""
    current_df = (
        current_rows(satellite_df, control)
        .dropna(subset=key)
        .select(key, *control.version_order, *attributes)
    )
    return get_latest_rows(current_df, [key], control.version_order).select(
        key, *attributes
    )


def build_daily_states(
    satellites: Sequence[DataFrame], key: str, control: ControlColumns = CONTROL
) -> DataFrame:
    """Return each key's end-of-day attributes across all satellites, for every ``day`` any of them loaded the key.

    All satellite columns except the key and version order columns are attributes. Versions are first
    aggregated to one row per key and day, so window partition size is bounded by the number of days.
    """
    order_by = control.version_order
    struct_cols = [f"_satellite{i}" for i in range(len(satellites))]
    versions_df = union_all(
        df.select(
            key,
            *order_by,
            struct(
                *[name for name in df.columns if name not in (key, *order_by)]
            ).alias(col),
        )
        for col, df in zip(struct_cols, satellites)
    )
    window = Window.partitionBy(key).orderBy("day")
    return (
        versions_df.dropna(subset=key)
        .groupBy(key, date_of(control.load_time).alias("day"))
        .agg(
            *[
                last_by(col, order_by, where=F.col(col).isNotNull()).alias(col)
                for col in struct_cols
            ]
        )
        .withColumns({col: LastNonNull(col).over(window) for col in struct_cols})
        .select(key, "day", *[f"{col}.*" for col in struct_cols])
    )


def build_merged_history(
    satellites: Sequence[DataFrame], key: str, control: ControlColumns = CONTROL
) -> DataFrame:
    """Collapse consecutive identical daily states into periods with ``valid_from`` and exclusive ``valid_to`` dates."""
    states_df = build_daily_states(satellites, key, control)
    attributes = states_df.columns[2:]
    state = struct(*attributes)
    window = Window.partitionBy(key).orderBy("day")
    return (
        states_df.withColumn("_before", lag(state).over(window))
        .where(is_distinct(state, "_before"))
        .select(
            key,
            F.col("day").alias("valid_from"),
            lead("day").over(window).alias("valid_to"),
            *attributes,
        )
    )


def build_point_in_time(
    hub_df: DataFrame,
    satellites: Sequence[DataFrame],
    key: str,
    snapshot_dates: Sequence[date],
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return each hub key's end-of-day state for every ``snapshot_date`` on or after its first hub load date.

    Each state is exploded to only the dates it covers, which avoids cross joining keys with dates.
    """
    membership_df = hub_df.select(
        key, *control.version_order, lit(True).alias("_in_hub")
    )
    states_df = build_daily_states([membership_df, *satellites], key, control)
    valid_to = F.col("_until")
    covered_dates = F.filter(
        lit(list(snapshot_dates)).cast("array<date>"),
        lambda snapshot: (snapshot >= F.col("day"))
        & (valid_to.isNull() | (snapshot < valid_to)),
    )
    return (
        states_df.withColumn(
            "_until", lead("day").over(Window.partitionBy(key).orderBy("day"))
        )
        .where("_in_hub")
        .select(
            key, explode(covered_dates).alias("snapshot_date"), *states_df.columns[3:]
        )
    )


def compute_effectivity(
    link_df: DataFrame, driving_key: str, key: str, control: ControlColumns = CONTROL
) -> DataFrame:
    """Compute effectivity periods for an insert-only link with one active relationship per driving key at a time.

    Returns each relationship's first row with ``effective_from``, ``effective_to`` and a current flag.
    """
    order_by = control.version_order
    return (
        KeyedRows.of(link_df.dropna(subset=[driving_key, key]), [driving_key], order_by)
        .transform(lambda df: get_earliest_rows(df, [driving_key, key], order_by))
        .with_columns({"effective_from": F.col(control.load_time)})
        .scan(effective_to=Lead(control.load_time))
        .rows()
        .withColumn(control.flag, as_flag(F.col("effective_to").isNull()))
    )


def count_change_patterns(
    df: DataFrame,
    entity_keys: Sequence[str],
    order_by: Sequence[str],
    attributes: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Count ``transitions`` between consecutive versions, grouped by the list of ``changed`` attributes."""
    versions_df = df.dropna(subset=entity_keys[0]).select(
        *entity_keys, *order_by, struct(*attributes).alias("_state")
    )
    change_flags = [
        is_distinct(F.col("_state")[name], F.col("_before")[name]).alias(name)
        for name in attributes
    ]
    changed_attributes = array_compact(
        array(*[when(F.col(name), name) for name in attributes])
    )
    return (
        KeyedRows.of(versions_df, entity_keys, order_by)
        .without_copies()
        .scan(_before=Lag("_state"))
        .rows()
        .where(F.col("_before").isNotNull())
        .groupBy(*per, *change_flags)
        .agg(count("*").alias("transitions"))
        .select(*per, changed_attributes.alias("changed"), "transitions")
    )
