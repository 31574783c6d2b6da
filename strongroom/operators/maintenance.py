"""Vault repair and maintenance. As in ``history``, a member's key columns start with the hash key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when
from pyspark.sql.types import StructField

from strongroom.control import CONTROL, ControlColumns
from strongroom.functions.columns import (
    all_not_null,
    all_of,
    as_flag,
    first_by,
    last_by,
)
from strongroom.functions.hashing import checksum, digest, hash_key
from strongroom.functions.times import timestamp_ntz_literal
from strongroom.operators.joins import lookup_join, anti_join
from strongroom.operators.keyed import KeyedRows, Lag, RunningCount
from strongroom.operators.rows import get_earliest_rows, get_latest_rows


def roll_back(
    satellite: DataFrame,
    member_keys: Sequence[str],
    since: datetime,
    control: ControlColumns = CONTROL,
) -> tuple[DataFrame, DataFrame]:
    """Roll back loads at or after ``since`` and return the remaining and removed rows.

    If a current row is removed, the member's latest remaining version becomes current again. Not suitable
    for link satellites, where expiring a key inserts no row that could be rolled back.
    """
    is_rolled_back = col(control.load_time) >= timestamp_ntz_literal(since)
    version_key = struct(*member_keys, *control.version_order)
    reopened_df = (
        satellite.dropna(subset=member_keys[0])
        .groupBy(*member_keys)
        .agg(
            bool_or(is_rolled_back & control.is_current).alias("_revived"),
            last_by(version_key, control.version_order, where=~is_rolled_back).alias(
                "_record"
            ),
        )
        .where("_revived")
        .select("_record", "_revived")
    )
    remaining_df = (
        lookup_join(
            satellite.where(~is_rolled_back).withColumn("_record", version_key),
            reopened_df,
            ["_record"],
        )
        .withColumn(control.flag, when(col("_revived"), 1).otherwise(col(control.flag)))
        .drop("_revived", "_record")
    )
    return remaining_df, satellite.where(is_rolled_back)


def repair_flags(
    satellite: DataFrame,
    member_keys: Sequence[str],
    may_expire: Column | bool = False,
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Deduplicate and mark only each member's latest version as current, keeping the stored flag in ``old_flag``.

    Where ``may_expire`` is true, as in a link satellite, a closed latest version stays closed.
    """
    has_expired = col(control.flag).eqNullSafe(0) & may_expire
    sort_key = struct(*control.version_order)
    is_latest = col(member_keys[0]).isNotNull() & (sort_key == col("_last"))
    return (
        KeyedRows.of(satellite, member_keys, control.version_order)
        .without_copies()
        .with_totals(_last=F.max(sort_key))
        .rows()
        .withColumns(
            {
                "old_flag": col(control.flag),
                control.flag: as_flag(is_latest & ~has_expired),
            }
        )
        .drop("_last")
    )


def repair_checksums(
    satellite: DataFrame, payload_cols: Sequence[str], control: ControlColumns = CONTROL
) -> DataFrame:
    """Recompute checksums from ``payload_cols``, keeping the stored value in ``old_checksum``.

    A row with an all-null payload is assumed to be erased and keeps its checksum if it has one.
    """
    is_null_payload = all_of(col(name).isNull() for name in payload_cols)
    new_checksum = coalesce(
        when(is_null_payload, col(control.checksum)), checksum(satellite, payload_cols)
    )
    return satellite.withColumns(
        {"old_checksum": col(control.checksum), control.checksum: new_checksum}
    )


def deduplicate_keys(
    df: DataFrame, keys: Sequence[str], control: ControlColumns = CONTROL
) -> DataFrame:
    """A hub or link with only the first row of each key and source system. Rows without a key all stay."""
    has_key = all_not_null(keys)
    earliest_df = get_earliest_rows(
        df.where(has_key), [*keys, control.system], control.version_order
    )
    return df.where(~has_key).unionByName(earliest_df)


def compact(
    satellite: DataFrame, member_keys: Sequence[str], control: ControlColumns = CONTROL
) -> DataFrame:
    """Merge each run of consecutive versions with equal checksums into its first row, counting ``merged_versions``.

    The merged row is current if any row in the run was. Rows with a null key or checksum are never merged.
    """
    order = control.version_order
    packed_df = satellite.select(
        *member_keys,
        *order,
        control.checksum,
        control.flag,
        struct("*").alias("_whole"),
    )
    continues_run = col(member_keys[0]).isNotNull() & (
        col(control.checksum) == col("_before")
    )

    def merge_runs(df: DataFrame) -> DataFrame:
        return df.groupBy(*member_keys, "_run").agg(
            first_by("_whole", order).alias("_whole"),
            bool_or(control.is_current).alias("_current"),
            count("*").alias("merged_versions"),
        )

    return (
        KeyedRows.of(packed_df, member_keys, order)
        .without_copies()
        .scan(_before=Lag(control.checksum))
        .scan(_run=RunningCount(~continues_run.eqNullSafe(True)))
        .transform(merge_runs)
        .rows()
        .select("_whole.*", "_current", "merged_versions")
        .withColumn(control.flag, as_flag(col("_current")))
        .drop("_current")
    )


def find_archivable_rows(
    satellite: DataFrame,
    member_keys: Sequence[str],
    cutoff: datetime,
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return closed rows, including duplicates, that a later version superseded before ``cutoff``."""
    old_df = satellite.dropna(subset=member_keys[0]).where(
        col(control.load_time) < timestamp_ntz_literal(cutoff)
    )
    version_keys = [*member_keys, *control.version_order]
    latest_before_cutoff_df = get_latest_rows(
        old_df.select(*version_keys), member_keys, control.version_order
    )
    return exclude_records(
        old_df.where(col(control.flag) == 0), latest_before_cutoff_df, version_keys
    )


def exclude_records(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove rows that match ``excluded_df`` on ``keys``, using a null-safe anti join."""
    join_key = struct(*keys).alias("_record")
    return anti_join(
        df.select("*", join_key), excluded_df.select(join_key), ["_record"]
    ).drop("_record")


def add_payload_attribute(
    satellite: DataFrame,
    payload_cols: Sequence[str],
    new_field: StructField,
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Add a null attribute and include it in all checksums, so that it triggers no spurious new versions."""
    extended_df = satellite.withColumn(
        new_field.name, lit(None).cast(new_field.dataType)
    )
    return extended_df.withColumn(
        control.checksum, checksum(extended_df, [*payload_cols, new_field.name])
    )


def erase_attributes(
    satellite: DataFrame, keys_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Set ``attributes`` to null in every version of the distinct keys in ``keys_df`` and mark those rows ``erased``.

    Checksums are left unchanged, so reloading the same source values does not restore the erased data.
    """
    marked_df = lookup_join(
        satellite, keys_df.withColumn("erased", lit(True)), keys_df.columns
    )
    is_retained = col("erased").isNull()
    return marked_df.withColumns(
        {name: when(is_retained, col(name)) for name in attributes}
        | {"erased": ~is_retained}
    )


def build_key_mapping(
    hubs: DataFrame, keys: Sequence[str], business_key: str, algorithm: str
) -> DataFrame:
    """Map each hub key with exactly one business key to that business key and its ``new_key`` under ``algorithm``."""
    return (
        hubs.dropna(subset=[*keys, business_key])
        .groupBy(*keys)
        .agg(
            F.min(business_key).alias(business_key),
            F.max(business_key).alias("_highest"),
        )
        .where(col(business_key) == col("_highest"))
        .select(*keys, business_key, hash_key(business_key, algorithm).alias("new_key"))
    )


def rekey_link(
    link: DataFrame, business_keys: Mapping[str, DataFrame], algorithm: str
) -> DataFrame:
    """Deduplicate a link and add ``new_key`` and ``new_parents``, hashed from its parents' business keys.

    ``business_keys`` maps each parent column, in hashing order, to a DataFrame of hash key and business key
    with one row per hash key. ``new_key`` is null if a non-null parent key is missing from its mapping.
    """
    lookup_cols = {
        parent: f"_business{index}" for index, parent in enumerate(business_keys)
    }
    df = link.distinct()
    for parent, mapping_df in business_keys.items():
        df = lookup_join(
            df, mapping_df.toDF(parent, lookup_cols[parent]), [parent], like=link
        )
    is_resolved = all_of(
        col(parent).isNull() | col(name).isNotNull()
        for parent, name in lookup_cols.items()
    )
    return df.withColumns(
        {
            "new_key": when(
                is_resolved, digest(*lookup_cols.values(), algorithm=algorithm)
            ),
            "new_parents": struct(
                *[
                    hash_key(name, algorithm).alias(parent)
                    for parent, name in lookup_cols.items()
                ]
            ),
        }
    ).drop(*lookup_cols.values())
