"""Replay landed feeds through the streaming loads defined in ``live``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.jobs import live
from strongroom.jobs.wallet import HASH_KEY, LINKS, Wallet


def stream_hub_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream landed transactions into all four hubs and return the inserted rows."""
    wallet = Wallet(spark, data_dir, out_dir)
    stream_load = live.hubs(wallet)
    start_versions = {name: hub.version for name, hub in stream_load.tables.items()}
    stream_load.replay(wallet.table("landed_transactions"), "record_id")
    inserted_df = wallet.for_each(
        stream_load.tables, lambda name, hub: hub.added_since(start_versions[name])
    )
    return inserted_df.select("datastore", HASH_KEY, "business_key", "ai_src_system")


def stream_link_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream landed transactions into the payment link and return the inserted rows."""
    wallet = Wallet(spark, data_dir, out_dir)
    stream_load = live.payment_link(wallet)
    start_version = stream_load.table.version
    stream_load.replay(wallet.table("landed_transactions"), "record_id")
    return stream_load.table.added_since(start_version).select(
        HASH_KEY, "ai_src_system", *LINKS["lnk_payment"]
    )


def stream_satellite_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream new versions into the transaction satellite without letting late-arriving changes supersede newer ones."""
    wallet = Wallet(spark, data_dir, out_dir)
    stream_load = live.transaction_satellite(wallet)
    stream_load.replay(wallet.table("landed_transactions"), "record_id")
    return stream_load.table.read().select(
        "record_id", HASH_KEY, "ah_checksum", "ai_current_flag", "changed_ts", "status"
    )


def stream_link_satellite_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream mandate snapshots into the mandate satellite, closing mandates missing from each snapshot."""
    wallet = Wallet(spark, data_dir, out_dir)
    stream_load = live.mandate_satellite(wallet)
    stream_load.replay(wallet.table("landed_mandates"), "snapshot_date")
    return stream_load.table.read().select(
        HASH_KEY, "snapshot_date", "ah_checksum", "ai_current_flag", "cadence", "amount"
    )


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count total, late-arriving and null-key records in the transaction feed per provider and hour."""
    wallet = Wallet(spark, data_dir, out_dir)
    stream_load = live.arrivals(wallet)
    stream_load.replay(wallet.table("landed_transactions"), "record_id")
    return stream_load.table.read()
