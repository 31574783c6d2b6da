"""Transform landed feeds into staged rows and load them into the vault."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    every,
    lit,
    posexplode,
    reverse,
    size,
    struct,
)
from pyspark.sql.types import StructType

from strongroom.functions.hashing import checksum, derived_record_id, digest, hash_key
from strongroom.jobs.feeds import (
    is_deletion,
    get_latest_account_records,
    build_staged_accounts,
    build_staged_transactions,
)
from strongroom.jobs.wallet import (
    CHANGE_ORDER,
    HASH_KEY,
    MAIN_SYSTEM,
    PAYMENT_BUSINESS_KEYS,
    SATELLITES,
    STORED_AT,
    Wallet,
    get_datastore_columns,
)
from strongroom.operators.delimited import parse_lines
from strongroom.operators.joins import anti_join
from strongroom.operators.rows import get_latest_rows, stack, union_all
from strongroom.operators.satellites import SatelliteRule
from strongroom.plans.loads import append_new_keys, merge_satellite
from strongroom.session import run_in_parallel
from strongroom.sources.scratch import materialize

log = logging.getLogger(__name__)

MERCHANT_FILE = "merchant_code string, name string, category string, status string, tags array<string>, changed_on date"


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hash keys, checksums and control columns for each landed transaction record."""
    landed_df = (
        Wallet(spark, data_dir)
        .table("landed_transactions")
        .drop("landed_ts", "changed_ts", "trace_no")
    )
    return build_staged_transactions(landed_df.distinct()).drop(
        *[name for name in landed_df.columns if name != "record_id"]
    )


def stage_account_satellites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each non-deleted account's latest record into four staged satellites, each with its own checksum."""
    wallet = Wallet(spark, data_dir, out_dir)
    staged_satellites = wallet.warehouse.save_all(
        "staging", build_staged_accounts(wallet.table("landed_accounts"))
    )
    return stack(staged_satellites, "datastore").select(
        "datastore", HASH_KEY, "record_id", "ah_checksum", "ai_current_flag"
    )


def stage_account_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each non-deleted account's cards into one staged row per slot, keeping the last entry for duplicate slots."""
    accounts = get_latest_account_records(
        Wallet(spark, data_dir).table("landed_accounts"), "cards"
    ).where(~is_deletion())
    position_from_end = array_position(reverse(col("cards.slot")), col("card.slot"))
    return (
        accounts.select(
            HASH_KEY, "cards", posexplode("cards").alias("position", "card")
        )
        .where(col("position") == size("cards") - position_from_end)
        .select(
            HASH_KEY,
            col("card.slot").alias("ax_sub_sequence"),
            digest("card.card_kind", "card.card_last4").alias("ah_checksum"),
            lit(1).alias("ai_current_flag"),
            "card.card_kind",
            "card.card_last4",
        )
    )


def merchant_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse merchant files into a typed staging table and quarantine invalid lines with their raw text and error reason."""
    wallet = Wallet(spark, data_dir, out_dir)
    schema = StructType.fromDDL(MERCHANT_FILE)
    parsed_df = materialize(
        parse_lines(wallet.table("landed_merchants").distinct(), "line", schema, "|")
    )
    valid_df = parsed_df.where(col("problem").isNull()).select(
        "record_id", "landed_ts", *schema.names
    )
    hash_columns = {
        HASH_KEY: hash_key("merchant_code"),
        "ah_checksum": checksum(valid_df, SATELLITES["sat_merchant"].payload),
    }

    staged_df = wallet.warehouse.save(
        "staging", "sat_merchant", valid_df.withColumns(hash_columns)
    )
    quarantined_df = wallet.warehouse.save(
        "quarantine",
        "landed_merchants",
        parsed_df.dropna(subset="problem").drop(*schema.names),
    )
    return union_all([staged_df, quarantined_df]).select(
        "record_id", "problem", HASH_KEY, "ah_checksum", *schema.names
    )


def transactions_landing_to_vault(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage landed transactions and load the transaction hub, the payment link and their satellites.

    Inserted rows are stamped with this run's start time, which is used to derive the ``is_new`` output column.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    landed_df = wallet.table("landed_transactions")
    wallet.warehouse.save(
        "quarantine",
        "landed_transactions",
        landed_df.where(col("transaction_no").isNull()),
    )
    sources = _build_transaction_sources(landed_df)

    def load_table(table_name: str) -> DataFrame:
        table = wallet.stored(table_name)
        source_df = wallet.stamped(
            sources[table_name].select(*get_datastore_columns(table_name)), table
        )
        if table_name in SATELLITES:
            counts = merge_satellite(table, source_df, SatelliteRule(HASH_KEY))
        else:
            counts = append_new_keys(
                table, source_df, HASH_KEY, MAIN_SYSTEM, unique=True
            )
        log.info("%s: %s", table_name, counts)
        return table.read()

    loaded_df = stack(
        dict(zip(sources, run_in_parallel(spark, load_table, sources))), "datastore"
    )
    is_new = col(STORED_AT).eqNullSafe(wallet.started)
    return loaded_df.select(
        "datastore",
        HASH_KEY,
        "ai_src_system",
        "ah_checksum",
        "ai_current_flag",
        is_new.alias("is_new"),
    )


def multi_source_hub_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the account hub from every feed that references accounts and return the inserted rows.

    This lets links resolve their hub keys before the master data arrives. Accounts not yet in the master feed are
    flagged as ``inferred``.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    master_feed = "landed_accounts"
    feeds = (master_feed, "landed_transactions", "landed_mandates")
    accounts = (
        stack(
            {
                feed: wallet.table(feed).select("account_no", "landed_ts")
                for feed in feeds
            },
            "feed",
        )
        .dropna(subset="account_no")
        .groupBy(col("account_no").alias("business_key"))
        .agg(
            F.min(struct("landed_ts", "feed")).alias("first"),
            every(col("feed") != master_feed).alias("inferred"),
        )
        .select(
            derived_record_id("business_key").alias("record_id"),
            hash_key("business_key").alias(HASH_KEY),
            lit(MAIN_SYSTEM).alias("ai_src_system"),
            col("first.landed_ts").alias("load_ts"),
            "business_key",
            col("first.feed").alias("first_source"),
            "inferred",
        )
    )
    hub = wallet.stored("hub_account")
    start_version = hub.version
    new_accounts = anti_join(
        accounts, hub.read_where("ai_src_system", MAIN_SYSTEM), [HASH_KEY], unique=True
    )
    hub.append(wallet.stamped(new_accounts, hub))
    return hub.added_since(
        start_version, notes="first_source string, inferred boolean"
    ).select(
        HASH_KEY,
        "business_key",
        "ai_src_system",
        col("load_ts").alias("first_seen_ts"),
        "first_source",
        "inferred",
    )


def _build_transaction_sources(landed_df: DataFrame) -> dict[str, DataFrame]:
    """Build a staged DataFrame, deduplicated by key, for each target table of the transaction feed.

    The feed is read only once because a transaction's latest row can be selected from the latest rows of its payments.
    """
    latest_df = get_latest_rows(
        landed_df.drop("trace_no"), list(PAYMENT_BUSINESS_KEYS.values()), CHANGE_ORDER
    )
    staged_df = build_staged_transactions(materialize(latest_df)).withColumnRenamed(
        "landed_ts", "load_ts"
    )
    payments = staged_df.withColumnsRenamed(
        {"kh_payment": HASH_KEY, "payment_checksum": "ah_checksum"}
    )
    transactions = staged_df.withColumnsRenamed(
        {
            "kh_transaction": HASH_KEY,
            "transaction_no": "business_key",
            "transaction_checksum": "ah_checksum",
        }
    ).select(
        "changed_ts",
        *dict.fromkeys(
            get_datastore_columns("hub_transaction")
            + get_datastore_columns("sat_transaction")
        ),
    )
    transactions = materialize(get_latest_rows(transactions, [HASH_KEY], CHANGE_ORDER))
    return {
        "hub_transaction": transactions,
        "lnk_payment": payments,
        "sat_transaction": transactions,
        "sat_payment": payments,
    }
