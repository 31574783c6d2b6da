"""Streaming loads for the wallet. Each consumes a stream of landed rows and creates its tables on first use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from strongroom.functions.hashing import digest, hash_key
from strongroom.functions.times import date_of, truncate_to_hour, is_late
from strongroom.jobs.feeds import (
    business_keys,
    build_staged_mandates,
    build_staged_transactions,
)
from strongroom.jobs.wallet import (
    DATASTORES,
    HASH_KEY,
    LATE_ARRIVAL_THRESHOLD,
    MAIN_SYSTEM,
    PAYMENT_BUSINESS_KEYS,
    SATELLITES,
    SNAPSHOT_DATES,
    SNAPSHOT_SATELLITE,
    Wallet,
    is_datastore,
)
from strongroom.session import run_in_parallel
from strongroom.sources.scratch import materialize
from strongroom.streaming.batches import StreamLoad
from strongroom.streaming.loads import (
    OrderedSatelliteLoad,
    RegisterLoad,
    RunningTotals,
    SnapshotLoad,
)


def hubs(wallet: Wallet) -> StreamLoad:
    """Build the streaming load for all four hubs from landed transactions."""
    tables = wallet.stored_tables("vault_hubs", DATASTORES["vault_hubs"])

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        deduplicated_df = _deduplicate_by_key(batch_df, ["business_key", "datastore"])
        keys_df = materialize(
            deduplicated_df.withColumn(HASH_KEY, hash_key("business_key"))
        )

        def load_hub(name: str) -> None:
            hub_df = wallet.stamped(
                keys_df.where(is_datastore(name)).drop("datastore"), tables[name]
            )
            RegisterLoad(tables[name], [HASH_KEY], MAIN_SYSTEM)(hub_df, load_id)

        run_in_parallel(wallet.spark, load_hub, tables)

    return StreamLoad(tables, business_keys, load_batch)


def payment_link(wallet: Wallet) -> StreamLoad:
    """Build the streaming load for the payment link from landed transactions."""
    loader = RegisterLoad(wallet.stored("lnk_payment"), [HASH_KEY], MAIN_SYSTEM)
    key_columns = list(PAYMENT_BUSINESS_KEYS.values())

    def prepare(landed_df: DataFrame) -> DataFrame:
        return landed_df.dropna(subset="transaction_no").select(
            "record_id", "landed_ts", *key_columns
        )

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        parent_keys = {
            parent: hash_key(column) for parent, column in PAYMENT_BUSINESS_KEYS.items()
        }
        payments_df = _deduplicate_by_key(batch_df, key_columns).withColumns(
            {HASH_KEY: digest(*key_columns), **parent_keys}
        )
        loader(
            wallet.stamped(
                materialize(payments_df.drop(*key_columns)), loader.register
            ),
            load_id,
        )

    return StreamLoad({"lnk_payment": loader.register}, prepare, load_batch)


def transaction_satellite(wallet: Wallet) -> StreamLoad:
    """Build the streaming load for the transaction satellite from landed transactions in record order.

    Stale changes are written to a side table.
    """
    warehouse = wallet.warehouse
    name = "sat_transaction"
    loader = OrderedSatelliteLoad(
        warehouse.table("live", name),
        warehouse.table("stale", name),
        HASH_KEY,
        "changed_ts",
    )

    def prepare(landed_df: DataFrame) -> DataFrame:
        return (
            build_staged_transactions(landed_df.dropna(subset="changed_ts"))
            .withColumnsRenamed(
                {"kh_transaction": HASH_KEY, "transaction_checksum": "ah_checksum"}
            )
            .select(
                "record_id",
                HASH_KEY,
                "ah_checksum",
                "changed_ts",
                *SATELLITES[name].payload,
            )
        )

    loader.create_tables(prepare(wallet.empty("landed_transactions")))
    return StreamLoad({name: loader.satellite}, prepare, loader)


def mandate_satellite(wallet: Wallet) -> StreamLoad:
    """Build the streaming load for the mandate satellite from full snapshots.

    Snapshots dated before the satellite's last batch load are skipped.
    """
    name = SNAPSHOT_SATELLITE
    latest_snapshot_table = wallet.warehouse.table("newest_snapshot", name)
    stale_table = wallet.warehouse.table("stale", name)
    loader = SnapshotLoad(
        wallet.stored(name),
        latest_snapshot_table,
        stale_table,
        HASH_KEY,
        *SNAPSHOT_DATES,
    )
    batch_loaded_df = loader.satellite.read().where(col("snapshot_date").isNull())
    last_batch_date = batch_loaded_df.agg(F.max(date_of("load_ts"))).first()[0]

    def prepare(landed_df: DataFrame) -> DataFrame:
        return (
            landed_df
            if last_batch_date is None
            else landed_df.where(col("snapshot_date") >= last_batch_date)
        )

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        loader(
            wallet.stamped(build_staged_mandates(batch_df), loader.satellite), load_id
        )

    return StreamLoad({name: loader.satellite}, prepare, load_batch)


def arrivals(wallet: Wallet) -> StreamLoad:
    """Build the streaming load that counts landed transactions by provider and hour of ``changed_ts``."""
    loader = RunningTotals(
        totals=wallet.warehouse.table("live", "arrivals"),
        seen=wallet.warehouse.table("live", "arrivals_seen"),
        group=["provider_code", "hour_start"],
        counts={
            "records": lit(True),
            "late_records": col("is_late"),
            "keyless_records": col("is_keyless"),
        },
        maxima={"last_landed_ts": "landed_ts"},
    )

    def prepare(landed_df: DataFrame) -> DataFrame:
        return landed_df.select(
            "record_id",
            "landed_ts",
            "provider_code",
            truncate_to_hour("changed_ts").alias("hour_start"),
            is_late("changed_ts", "landed_ts", LATE_ARRIVAL_THRESHOLD).alias("is_late"),
            col("transaction_no").isNull().alias("is_keyless"),
        )

    loader.create_tables(prepare(wallet.empty("landed_transactions")))
    return StreamLoad({"arrivals": loader.totals}, prepare, loader)


def _deduplicate_by_key(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return one row per key with the control columns of a hub or link."""
    deduplicated_df = df.groupBy(*key_columns).agg(
        F.min("record_id").alias("record_id"), F.min("landed_ts").alias("load_ts")
    )
    return deduplicated_df.withColumn("ai_src_system", lit(MAIN_SYSTEM))


# Maps each load name to its source feed and builder function.
LOADS = {
    "hubs": ("landed_transactions", hubs),
    "payment_link": ("landed_transactions", payment_link),
    "transaction_satellite": ("landed_transactions", transaction_satellite),
    "mandate_satellite": ("landed_mandates", mandate_satellite),
    "arrivals": ("landed_transactions", arrivals),
}
