"""Staging transformations for the wallet's landed feeds, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from strongroom.functions.columns import all_not_null
from strongroom.functions.hashing import checksum, digest, hash_key
from strongroom.jobs.wallet import (
    ACCOUNT_PAYLOADS,
    CHANGE_ORDER,
    HASH_KEY,
    MAIN_SYSTEM,
    PARENT_HUBS,
    PAYMENT_BUSINESS_KEYS,
    SATELLITES,
)
from strongroom.operators.rows import get_latest_rows
from strongroom.sources.scratch import materialize

MANDATE_KEY = ("account_no", "merchant_code")


def is_deletion() -> Column:
    """Return a predicate that matches delete records in the account feed. It never evaluates to null."""
    return col("op").eqNullSafe("D")


def get_latest_account_records(accounts: DataFrame, *attributes: str) -> DataFrame:
    """Return the latest change record per account, including deletes, with its hash key and the given attributes."""
    changes = accounts.dropna(subset="account_no").select(
        "account_no", "op", *CHANGE_ORDER, *attributes
    )
    return get_latest_rows(changes, ["account_no"], CHANGE_ORDER).withColumn(
        HASH_KEY, hash_key("account_no")
    )


def build_staged_accounts(accounts: DataFrame) -> dict[str, DataFrame]:
    """Split the latest record of each non-deleted account by satellite, adding a checksum of each payload."""
    attributes = [name for payload in ACCOUNT_PAYLOADS.values() for name in payload]
    active_accounts = materialize(
        get_latest_account_records(accounts, *attributes).where(~is_deletion())
    )
    return {
        name: active_accounts.select(HASH_KEY, "record_id", *payload).withColumns(
            {
                "ah_checksum": checksum(active_accounts, payload),
                "ai_current_flag": lit(1),
            }
        )
        for name, payload in ACCOUNT_PAYLOADS.items()
    }


def business_keys(transactions: DataFrame) -> DataFrame:
    """Unpivot landed transactions to one row per ``business_key`` occurrence, with its hub name in ``datastore``."""
    hub_columns = [
        col(column).alias(PARENT_HUBS[parent])
        for parent, column in PAYMENT_BUSINESS_KEYS.items()
    ]
    return transactions.unpivot(
        ["record_id", "landed_ts"], hub_columns, "datastore", "business_key"
    ).dropna()


def build_staged_transactions(transactions: DataFrame) -> DataFrame:
    """Drop transactions with a null ``transaction_no`` and add hash keys, checksums and control columns."""
    return transactions.dropna(subset="transaction_no").withColumns(
        {
            **{
                parent: hash_key(business_key)
                for parent, business_key in PAYMENT_BUSINESS_KEYS.items()
            },
            "kh_payment": digest(*PAYMENT_BUSINESS_KEYS.values()),
            "transaction_checksum": checksum(
                transactions, SATELLITES["sat_transaction"].payload
            ),
            "payment_checksum": checksum(
                transactions, SATELLITES["sat_payment"].payload
            ),
            "ai_src_system": lit(MAIN_SYSTEM),
            "ai_current_flag": lit(1),
        }
    )


def build_staged_mandates(mandates: DataFrame) -> DataFrame:
    """Return the latest record per mandate and snapshot, with its hash key, checksum and payload.

    Rows with an incomplete business key get a null hash key and are deduplicated to one row per snapshot.
    """
    payload = SATELLITES["sat_mandate"].payload
    keyed_mandates = mandates.select(
        when(all_not_null(MANDATE_KEY), digest(*MANDATE_KEY)).alias(HASH_KEY),
        "snapshot_date",
        "record_id",
        col("landed_ts").alias("load_ts"),
        *payload,
    )
    return get_latest_rows(
        keyed_mandates, [HASH_KEY, "snapshot_date"], ["record_id"]
    ).withColumns(
        {"ah_checksum": checksum(mandates, payload), "ai_current_flag": lit(1)}
    )
