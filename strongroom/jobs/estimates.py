"""Sketch-based approximations for metrics that do not justify an exact computation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from strongroom.functions.times import date_of, micros_between
from strongroom.jobs.wallet import (
    HASH_KEY,
    MAIN_SYSTEM,
    PARENT_HUBS,
    PAYMENT_BUSINESS_KEYS,
    Wallet,
)
from strongroom.operators import sketches


def approx_key_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct business key counts by landing date, to size hub loads.

    The daily sketches are saved so ``sketches.estimate_keys_between`` can query any date range without a rescan.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    transactions = wallet.table("landed_transactions").withColumn(
        "landed_date", date_of("landed_ts")
    )
    daily_sketches = sketches.build_daily_key_sketches(
        transactions, "landed_date", list(PAYMENT_BUSINESS_KEYS.values())
    )
    return sketches.estimate_running_key_counts(
        wallet.warehouse.save("sketches", "daily_keys", daily_sketches), "landed_date"
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, share: float = 0.01
) -> DataFrame:
    """Find parent keys that account for at least ``share`` of a link's rows and would cause join skew."""
    links = Wallet(spark, data_dir, out_dir).table("vault_links")
    parent_keys = links.unpivot(
        "datastore", list(PARENT_HUBS), "parent_column", "hot_key"
    )
    return sketches.find_frequent_values(
        parent_keys, "hot_key", ["datastore", "parent_column"], share
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles per provider, in microseconds, to size the batch lookback window."""
    transactions = Wallet(spark, data_dir).table("landed_transactions")
    lags = transactions.withColumn("lag", micros_between("changed_ts", "landed_ts"))
    return sketches.estimate_quantiles(
        lags,
        "lag",
        ["provider_code"],
        {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99},
    )


def approx_new_key_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the hub keys and probe it to identify staged keys that are definitely new."""
    wallet = Wallet(spark, data_dir, out_dir)
    key_columns = ["datastore", HASH_KEY]
    existing_keys = (
        wallet.table("vault_hubs")
        .where(col("ai_src_system") == MAIN_SYSTEM)
        .select(*key_columns)
        .dropna()
    )
    bloom_filter = wallet.warehouse.save(
        "sketches", "hub_keys", sketches.build_bloom_filter(existing_keys)
    )
    staged_keys = (
        wallet.table("staged_hubs")
        .dropna(subset=HASH_KEY)
        .groupBy(*key_columns)
        .agg(count("*").alias("staged_rows"))
    )
    return sketches.probe_bloom_filter(staged_keys, key_columns, bloom_filter)
