"""Jobs that build information marts from the vault: effective-dated history, dimensions, facts and bridge tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, lit

from strongroom.functions.times import week_end_date
from strongroom.jobs.payment_mart import PaymentMart
from strongroom.jobs.wallet import (
    ACCOUNT_PAYLOADS,
    HASH_KEY,
    MAIN_SYSTEM,
    VERSION_KEYS,
    STORED_CONTROL_COLUMNS,
    VERSION_ORDER,
    Wallet,
)
from strongroom.operators import history
from strongroom.operators.changes import current_rows
from strongroom.operators.joins import lookup_join
from strongroom.operators.rows import get_earliest_rows, union_all

AS_OF = datetime(2025, 2, 1)
_CURRENT_DIMENSION = {
    "sat_account_financial": ("balance", "credit_limit"),
    "sat_account_location": ("province", "city"),
    "sat_account_operational": ("status", "tier"),
    "sat_account_personal": ("name", "email"),
}
_HISTORY_DIMENSION = {
    "sat_account_financial": "balance",
    "sat_account_location": "city",
    "sat_account_operational": "status",
    "sat_account_personal": "email",
}


def satellite_validity_periods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive the version number and end date of every satellite version, since the loads do not store them."""
    periods_df = history.compute_validity_periods(
        Wallet(spark, data_dir, out_dir).table("vault_sats"), VERSION_KEYS
    )
    return periods_df.select(
        "record_id",
        "datastore",
        HASH_KEY,
        "ax_sub_sequence",
        col("version_no").cast("int"),
        "valid_from",
        "valid_to",
    )


def satellites_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    when: datetime = AS_OF,
) -> DataFrame:
    """Return the version of every satellite key as of ``when``, and whether it has changed since."""
    return history.get_versions_as_of(
        Wallet(spark, data_dir, out_dir).table("vault_sats"), VERSION_KEYS, when
    ).select(
        "record_id",
        "datastore",
        HASH_KEY,
        "ax_sub_sequence",
        "load_ts",
        "ah_checksum",
        "later_versions",
        "changed_since",
    )


def account_point_in_time_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the point-in-time (PIT) table that maps each account to its versions in the four account satellites.

    A snapshot is taken at the end of each week that had a load.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    # Safe to collect to the driver: at most 53 dates per year, regardless of vault size.
    snapshot_dates = (
        wallet.table("vault_sats").agg(collect_set(week_end_date("load_ts"))).first()[0]
    )
    satellite_dfs = [
        wallet.vault(name).select(
            HASH_KEY,
            *VERSION_ORDER,
            col("record_id").alias(f"{name.removeprefix('sat_account_')}_record_id"),
        )
        for name in ACCOUNT_PAYLOADS
    ]
    pit_df = history.build_point_in_time(
        wallet.vault("hub_account"), satellite_dfs, HASH_KEY, sorted(snapshot_dates)
    )
    return wallet.warehouse.save("mart", "pit_account", pit_df)


def account_current_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per account with its account number, current attributes and card count."""
    wallet = Wallet(spark, data_dir, out_dir)
    accounts_df = get_earliest_rows(
        wallet.versions("hub_account").dropna(subset=HASH_KEY),
        [HASH_KEY],
        STORED_CONTROL_COLUMNS.version_order,
    )
    dimension_df = accounts_df.select(HASH_KEY, col("business_key").alias("account_no"))
    # Each input has one row per account and is already partitioned by the join key, so these joins need no shuffle.
    for name, attributes in _CURRENT_DIMENSION.items():
        current_df = history.get_current_versions(
            wallet.versions(name), HASH_KEY, attributes, STORED_CONTROL_COLUMNS
        )
        dimension_df = dimension_df.join(current_df, HASH_KEY, "left")
    cards_by_account = current_rows(wallet.vault("sat_account_card")).groupBy(HASH_KEY)
    card_counts_df = cards_by_account.agg(
        count_distinct("ax_sub_sequence").alias("card_count")
    )
    return dimension_df.join(card_counts_df, HASH_KEY, "left").fillna({"card_count": 0})


def account_history_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the balance, city, status and email histories into one SCD Type 2 dimension with validity dates."""
    wallet = Wallet(spark, data_dir, out_dir)
    satellite_dfs = [
        wallet.vault(name).select(HASH_KEY, *VERSION_ORDER, column)
        for name, column in _HISTORY_DIMENSION.items()
    ]
    return history.build_merged_history(satellite_dfs, HASH_KEY)


def driving_key_effectivity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive the provider effectivity periods for each transaction from the insert-only payment link."""
    link_df = (
        Wallet(spark, data_dir, out_dir)
        .vault("lnk_payment")
        .where(col("ai_src_system") == MAIN_SYSTEM)
    )
    columns = ["kh_transaction", HASH_KEY, "kh_provider"]
    periods_df = history.compute_effectivity(
        link_df.select(*columns, *VERSION_ORDER), "kh_transaction", HASH_KEY
    )
    return periods_df.select(
        *columns, "effective_from", "effective_to", "ai_current_flag"
    )


def payment_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per transaction, with the vault's account and merchant attributes as of the transaction's start."""
    return PaymentMart(Wallet(spark, data_dir, out_dir)).build_facts()


def account_merchant_bridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a bridge table with one row per account-merchant pair linked by a payment or a mandate."""
    wallet = Wallet(spark, data_dir, out_dir)
    key_columns = ["kh_account", "kh_merchant"]
    active_mandates_df = (
        current_rows(wallet.vault("sat_mandate"))
        .select(HASH_KEY)
        .distinct()
        .withColumn("is_active", lit(True))
    )
    bridge_df = (
        union_all(
            [
                wallet.vault("lnk_payment"),
                lookup_join(
                    wallet.vault("lnk_mandate"), active_mandates_df, [HASH_KEY]
                ),
            ]
        )
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(
            count_distinct("kh_transaction").alias("transactions"),
            F.min("load_ts").alias("first_load_ts"),
            F.max("load_ts").alias("last_load_ts"),
            (count("is_active") > 0).alias("active_mandate"),
        )
    )
    return wallet.warehouse.save("mart", "bridge_account_merchant", bridge_df)
