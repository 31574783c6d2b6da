"""Jobs that load the staged batch into individual hubs, links and satellites."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from strongroom.errors import AmbiguousBatchError
from strongroom.functions.columns import all_not_null
from strongroom.functions.times import timestamp_ntz_literal
from strongroom.jobs.catalog_vault import LOAD_MONTH, CatalogVault
from strongroom.jobs.feeds import build_staged_accounts
from strongroom.jobs.wallet import (
    ACCOUNT_PAYLOADS,
    HASH_KEY,
    LINKS,
    MAIN_SYSTEM,
    PARENT_HUBS,
    Wallet,
)
from strongroom.operators import registers, satellites
from strongroom.operators.rows import stack, union_all
from strongroom.operators.satellites import SatelliteRule
from strongroom.plans.flow import FlowReport, LoadResult
from strongroom.plans.loads import read_change_feed, merge_satellite
from strongroom.session import run_in_parallel
from strongroom.sources.scratch import materialize

log = logging.getLogger(__name__)

ACCOUNT_BUCKETS = 8
SECOND_BATCH_AT = datetime(2025, 5, 1)


def hub_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the account hub after inserting the staged keys that are new for the main source system."""
    wallet = Wallet(spark, data_dir, out_dir)
    return registers.load_hub(
        wallet.vault("hub_account"), wallet.staged("hub_account"), HASH_KEY, MAIN_SYSTEM
    )


def link_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the mandate link after inserting the staged relationships that are new for the main source system."""
    wallet = Wallet(spark, data_dir, out_dir)
    return registers.load_link(
        wallet.vault("lnk_mandate"), wallet.staged("lnk_mandate"), HASH_KEY, MAIN_SYSTEM
    )


def same_as_link_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the same-as link after inserting the staged duplicate-to-master account pairs."""
    wallet = Wallet(spark, data_dir, out_dir)
    name = "lnk_same_account"
    return registers.load_same_as_link(
        wallet.vault(name), wallet.staged(name), HASH_KEY, MAIN_SYSTEM
    )


def satellite_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the account financial satellite after an SCD Type 2 load that closes and replaces changed versions."""
    return _load_or_keep_existing(
        satellites.load_satellite,
        Wallet(spark, data_dir, out_dir),
        "sat_account_financial",
    )


def multi_active_satellite_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the card satellite after loading the batch, versioned independently per account and sub-sequence."""
    return _load_or_keep_existing(
        satellites.load_multi_active_satellite,
        Wallet(spark, data_dir, out_dir),
        "sat_account_card",
    )


def link_satellite_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the mandate satellite after loading the staged snapshot, closing mandates absent from the snapshot."""
    return _load_or_keep_existing(
        satellites.load_link_satellite, Wallet(spark, data_dir, out_dir), "sat_mandate"
    )


def multi_active_set_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the card satellite after loading complete card sets, closing cards absent from their account's set."""
    wallet = Wallet(spark, data_dir, out_dir)
    name = "sat_account_card"
    return satellites.load_member_sets(
        wallet.vault(name), wallet.staged(name), HASH_KEY
    ).drop("load_ts")


def table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the transaction satellite and its staged batch in the Spark catalog, then run the load by table name.

    The satellite is partitioned by month so that unchanged partitions are not rewritten.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    name = "sat_transaction"
    catalog = CatalogVault(wallet)
    catalog.create(name, lambda writer: writer.partitionBy(LOAD_MONTH))
    wallet.record(FlowReport([catalog.load(name, wallet.staged(name))]))
    return catalog.read(name).drop(LOAD_MONTH)


def partitioned_satellite_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load two batches each into a partitioned and a bucketed catalog satellite, and return the union of both tables.

    The first is the staged batch; the second contains the latest record of every non-deleted account.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    catalog = CatalogVault(wallet)
    account_batches = build_staged_accounts(wallet.table("landed_accounts"))
    layouts = {
        "sat_account_location": lambda writer: writer.partitionBy(LOAD_MONTH),
        "sat_account_operational": lambda writer: writer.bucketBy(
            ACCOUNT_BUCKETS, HASH_KEY
        ),
    }

    def load_batches(name: str) -> list[LoadResult]:
        catalog.create(name, layouts[name])
        second_batch_df = account_batches[name].withColumn(
            "load_ts", timestamp_ntz_literal(SECOND_BATCH_AT)
        )
        return [
            catalog.load(name, batch_df)
            for batch_df in (wallet.staged(name), second_batch_df)
        ]

    wallet.record(
        FlowReport(
            [
                result
                for results in run_in_parallel(spark, load_batches, layouts)
                for result in results
            ]
        )
    )
    payload_columns = [column for name in layouts for column in ACCOUNT_PAYLOADS[name]]
    return stack({name: catalog.read(name) for name in layouts}, "datastore").select(
        "datastore",
        "record_id",
        HASH_KEY,
        "ah_checksum",
        "ai_current_flag",
        "load_ts",
        LOAD_MONTH,
        *payload_columns,
    )


def load_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the mandate satellite and publish the inserted and closed rows for downstream incremental refreshes."""
    wallet = Wallet(spark, data_dir, out_dir)
    name = "sat_mandate"
    load_id = uuid4().hex
    satellite = wallet.stored(name)
    try:
        batch_df = wallet.stamped(wallet.staged(name), satellite)
        merge_satellite(
            satellite, batch_df, SatelliteRule(HASH_KEY, snapshot=True), load_id
        )
        changes_df = read_change_feed(satellite, load_id)
    except AmbiguousBatchError as error:
        log.warning("%s was refused: %s", name, error)
        changes_df = satellite.read().withColumn("action", lit("")).where("false")
    feed_df = changes_df.select(
        "action", "record_id", HASH_KEY, "ah_checksum", "cadence", "amount"
    )
    return wallet.warehouse.save("changes", name, feed_df)


def multi_system_hub_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every source system into all hubs at once, in a way that is safe to repeat; returns the new rows."""
    wallet = Wallet(spark, data_dir, out_dir)
    hubs_df = wallet.table("vault_hubs")
    staged_df = wallet.table("staged_hubs")
    wallet.warehouse.save(
        "quarantine",
        "staged_hubs",
        staged_df.where(~all_not_null([HASH_KEY, "ai_src_system"])),
    )
    inserted_df = wallet.add_to_hubs(
        registers.get_inserts_per_system(hubs_df, staged_df, [HASH_KEY, "datastore"])
    )
    return inserted_df.select(
        "datastore", HASH_KEY, "ai_src_system", "record_id", "load_ts", "business_key"
    )


def link_load_parent_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the payment links whose parent keys all exist, hold the rest for retry, and return each record's outcome.

    Records held by a previous run with the same ``out_dir`` are revalidated along with the batch.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    name = "lnk_payment"
    link_table = wallet.stored(name)
    held_table = wallet.warehouse.table("held", name)
    batch_df = materialize(
        union_all(
            [wallet.staged(name), *([held_table.read()] if held_table.exists() else [])]
        ).distinct()
    )
    parent_keys = {
        parent: wallet.vault(PARENT_HUBS[parent])
        .unionByName(wallet.staged(PARENT_HUBS[parent]))
        .select(HASH_KEY)
        for parent in LINKS[name]
    }
    checked_df = materialize(
        registers.check_link_parents(
            link_table.read(), batch_df, HASH_KEY, MAIN_SYSTEM, parent_keys
        )
    )

    link_table.append(
        wallet.stamped(
            checked_df.where(col("outcome") == "inserted").select(*batch_df.columns),
            link_table,
        )
    )
    held_table.replace(
        checked_df.where(col("outcome") == "held").select(*batch_df.columns)
    )
    return checked_df.select("record_id", HASH_KEY, "outcome", "missing_parents")


def satellite_load_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the merchant satellite, quarantining invalid or conflicting rows instead of rejecting the whole batch.

    Returns the satellite rows with a null ``reason`` and the quarantined rows with their rejection reason.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    name = "sat_merchant"
    satellite = wallet.stored(name)
    checked_df = materialize(satellites.validate_batch(wallet.staged(name), [HASH_KEY]))
    is_valid = col("reason").isNull()

    rejected_df = wallet.warehouse.save("quarantine", name, checked_df.where(~is_valid))
    valid_df = wallet.stamped(checked_df.where(is_valid).drop("reason"), satellite)
    log.info(
        "%s: %s", name, merge_satellite(satellite, valid_df, SatelliteRule(HASH_KEY))
    )
    return union_all([rejected_df, satellite.read()]).select(
        "reason",
        "record_id",
        HASH_KEY,
        "ah_checksum",
        "ai_current_flag",
        "name",
        "status",
    )


def _load_or_keep_existing(
    load_fn: Callable[..., DataFrame], wallet: Wallet, name: str
) -> DataFrame:
    """Return the satellite after loading its staged batch, or unchanged if the batch is rejected as ambiguous."""
    try:
        return load_fn(wallet.vault(name), wallet.staged(name), HASH_KEY)
    except AmbiguousBatchError as error:
        log.warning("%s was refused: %s", name, error)
        return wallet.vault(name)
