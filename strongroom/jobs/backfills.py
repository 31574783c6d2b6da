"""Backfill jobs that rebuild history from all landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strongroom.functions.hashing import hash_key
from strongroom.functions.times import date_of, is_late
from strongroom.jobs.feeds import MANDATE_KEY, is_deletion, build_staged_mandates
from strongroom.jobs.wallet import (
    ACCOUNT_PAYLOADS,
    CHANGE_ORDER,
    HASH_KEY,
    LATE_ARRIVAL_THRESHOLD,
    Wallet,
)
from strongroom.operators import snapshots
from strongroom.operators.backfill import (
    ChangeHistory,
    derive_lifecycle_events,
    split_versions,
)
from strongroom.operators.keyed import KeyedRows
from strongroom.operators.rows import get_latest_rows, stack


def satellite_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the four account satellites as if one load had run per landing date."""
    wallet = Wallet(spark, data_dir, out_dir)
    attributes = [name for payload in ACCOUNT_PAYLOADS.values() for name in payload]
    changes_df = (
        wallet.table("landed_accounts")
        .where(col("account_no").isNotNull() & ~is_deletion())
        .select(
            hash_key("account_no").alias(HASH_KEY),
            date_of("landed_ts").alias("load_date"),
            *CHANGE_ORDER,
            *attributes,
        )
    )
    keyed_changes = KeyedRows.of(changes_df, [HASH_KEY], ["load_date"])
    daily_latest = keyed_changes.transform(
        lambda df: get_latest_rows(df, [HASH_KEY, "load_date"], CHANGE_ORDER)
    )
    satellite_dfs = wallet.warehouse.save_all(
        "backfill", split_versions(daily_latest, ACCOUNT_PAYLOADS)
    )
    return stack(satellite_dfs, "datastore").select(
        "datastore",
        HASH_KEY,
        "load_date",
        "record_id",
        "ah_checksum",
        "ai_current_flag",
    )


def link_satellite_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the mandate satellite from all snapshots, with start and end dates for each version."""
    wallet = Wallet(spark, data_dir, out_dir)
    return wallet.warehouse.save(
        "backfill",
        "sat_mandate",
        _build_mandate_versions(wallet.table("landed_mandates")),
    )


def complete_snapshot_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the mandate satellite, skipping snapshots that appear incomplete.

    A truncated snapshot would otherwise end-date most mandates and reopen them a week later.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    mandates_df = wallet.table("landed_mandates")
    incomplete_df = snapshots.check_completeness(
        mandates_df, MANDATE_KEY, "snapshot_date"
    ).where("suspect")
    skipped_df = wallet.warehouse.save("backfill", "skipped_snapshots", incomplete_df)
    complete_df = mandates_df.join(skipped_df, "snapshot_date", "left_anti")
    return wallet.warehouse.save(
        "backfill", "sat_mandate", _build_mandate_versions(complete_df)
    )


def late_row_history_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the account status and tier history, then merge late-arriving changes in event-time order."""
    wallet = Wallet(spark, data_dir, out_dir)
    history = ChangeHistory(
        "account_no", CHANGE_ORDER, ACCOUNT_PAYLOADS["sat_account_operational"]
    )
    is_late_arrival = is_late("changed_ts", "landed_ts", LATE_ARRIVAL_THRESHOLD)
    changes_df = (
        wallet.table("landed_accounts")
        .dropna(subset=["account_no", "changed_ts"])
        .where(~is_deletion())
        .select(
            "account_no",
            *CHANGE_ORDER,
            *history.attributes,
            is_late_arrival.alias("late"),
        )
    )
    table = wallet.warehouse.table("backfill", "account_operational_history")
    table.replace(history.build(changes_df.where(~col("late"))))
    table.replace(history.merge(table.read(), changes_df.where("late")))
    return (
        table.read()
        .where("is_version")
        .withColumnRenamed("changed_ts", "valid_from")
        .select(
            "record_id",
            "account_no",
            "valid_from",
            "valid_to",
            "ai_current_flag",
            *history.attributes,
            "late",
        )
    )


def status_tracking_satellite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record when each account was created, deleted and restored, which the other account satellites do not track."""
    wallet = Wallet(spark, data_dir, out_dir)
    events_df = derive_lifecycle_events(
        wallet.table("landed_accounts"), "account_no", CHANGE_ORDER, is_deletion()
    )
    satellite_df = events_df.select(
        "record_id",
        hash_key("account_no").alias(HASH_KEY),
        "changed_ts",
        "event",
        "ai_current_flag",
    )
    return wallet.warehouse.save("backfill", "sat_account_lifecycle", satellite_df)


def _build_mandate_versions(mandates_df: DataFrame) -> DataFrame:
    staged_df = build_staged_mandates(mandates_df.dropna(subset=list(MANDATE_KEY)))
    versions_df = snapshots.build_snapshot_versions(
        staged_df,
        snapshots.build_calendar(mandates_df, "snapshot_date"),
        HASH_KEY,
        "snapshot_date",
    )
    return versions_df.select(
        HASH_KEY,
        "from_date",
        "to_date",
        "end_reason",
        "ah_checksum",
        "ai_current_flag",
        "cadence",
        "amount",
    )
