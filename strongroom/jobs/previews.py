"""Read-only previews of the changes that loading the staged batch would make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from strongroom.jobs.wallet import (
    HASH_KEY,
    MAIN_SYSTEM,
    MATCH_KEYS,
    MULTI_ACTIVE_SATELLITE,
    SNAPSHOT_SATELLITE,
    Wallet,
    is_datastore,
)
from strongroom.operators import changes, snapshots
from strongroom.operators.rows import union_all

_VERSION_COLUMNS = (
    "datastore",
    "record_id",
    HASH_KEY,
    "ax_sub_sequence",
    "ah_checksum",
    "load_ts",
)


def current_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all satellite rows flagged as current."""
    return changes.current_rows(
        Wallet(spark, data_dir, out_dir).table("vault_sats")
    ).select(*_VERSION_COLUMNS)


def new_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return staged hub, link and satellite rows that have no match in their target, with the reason for each."""
    wallet = Wallet(spark, data_dir, out_dir)
    join_keys = [HASH_KEY, "datastore"]
    in_main_system = col("ai_src_system") == MAIN_SYSTEM
    is_current = col("ai_current_flag") == 1
    stored_df, staged_df = _get_stored_and_staged_satellites(wallet)
    is_multi_active = is_datastore(MULTI_ACTIVE_SATELLITE)
    unmatched_dfs = [
        changes.new_rows(
            wallet.table("vault_hubs"),
            wallet.table("staged_hubs"),
            join_keys,
            in_main_system,
        ),
        changes.new_rows(
            wallet.table("vault_links"),
            wallet.table("staged_links"),
            join_keys,
            in_main_system,
        ),
        changes.new_rows(
            stored_df.where(~is_multi_active),
            staged_df.where(~is_multi_active),
            join_keys,
            is_current,
        ),
        changes.new_rows(
            stored_df.where(is_multi_active),
            staged_df.where(is_multi_active),
            join_keys,
            is_current,
            ["ax_sub_sequence"],
        ),
    ]
    return union_all(
        df.select("datastore", "record_id", HASH_KEY, "reason") for df in unmatched_dfs
    )


def changed_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each staged satellite row to every matching current version with a different checksum."""
    return changes.changed_rows(
        *_get_stored_and_staged_satellites(Wallet(spark, data_dir, out_dir)), MATCH_KEYS
    ).select(
        "datastore",
        HASH_KEY,
        col("staged.record_id").alias("staged_record_id"),
        col("current.record_id").alias("current_record_id"),
        col("current.ah_checksum").alias("old_checksum"),
        col("staged.ah_checksum").alias("new_checksum"),
    )


def superseded_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the current satellite rows that the staged batch would supersede."""
    return changes.superseded_rows(
        *_get_stored_and_staged_satellites(Wallet(spark, data_dir, out_dir)), MATCH_KEYS
    ).select(*_VERSION_COLUMNS)


def absent_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return current mandates that are missing from the staged snapshot and would be closed by the load."""
    wallet = Wallet(spark, data_dir, out_dir)
    absent_df = changes.find_absent_rows(
        wallet.vault(SNAPSHOT_SATELLITE), wallet.staged(SNAPSHOT_SATELLITE), [HASH_KEY]
    )
    return absent_df.drop("ai_current_flag")


def ambiguous_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the duplicate staged keys that would cause a satellite load to be rejected."""
    sub_sequence = when(is_datastore(MULTI_ACTIVE_SATELLITE), col("slot"))
    return changes.find_ambiguous_keys(
        *_get_stored_and_staged_satellites(Wallet(spark, data_dir, out_dir)), MATCH_KEYS
    ).select(
        "datastore",
        HASH_KEY,
        sub_sequence.alias("ax_sub_sequence"),
        "staged_rows",
        "staged_checksums",
        "current_rows",
    )


def load_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run each satellite load, reporting how many rows it would insert and close and whether it would be rejected."""
    target_df, source_df = _get_stored_and_staged_satellites(
        Wallet(spark, data_dir, out_dir)
    )
    return changes.load_metrics(
        target_df,
        source_df,
        MATCH_KEYS,
        ["datastore"],
        expires=is_datastore(SNAPSHOT_SATELLITE),
    )


def snapshot_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive mandate snapshots to detect an incomplete snapshot before it closes valid mandates."""
    mandates = Wallet(spark, data_dir).table("landed_mandates")
    return snapshots.check_completeness(
        mandates, ["account_no", "merchant_code"], "snapshot_date"
    )


def _get_stored_and_staged_satellites(wallet: Wallet) -> tuple[DataFrame, DataFrame]:
    """Return the stored and staged satellite rows without their payload columns."""
    columns = [*_VERSION_COLUMNS, "ai_current_flag", "slot"]
    return wallet.matchable("vault_sats").select(*columns), wallet.matchable(
        "staged_sats"
    ).select(*columns)
