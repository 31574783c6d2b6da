"""Data quality audits for issues that loads miss, since loads do not deduplicate or validate parent keys or payloads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from strongroom.functions.columns import is_distinct, map_lookup
from strongroom.functions.hashing import hash_key
from strongroom.functions.times import timestamp_ntz_literal
from strongroom.jobs.wallet import (
    CHANGE_ORDER,
    HASH_KEY,
    MAIN_SYSTEM,
    MATCH_KEYS,
    VERSION_KEYS,
    PARENT_HUBS,
    PAYLOAD_COLUMNS,
    SATELLITES,
    SNAPSHOT_SATELLITE,
    STORED_CONTROL_COLUMNS,
    Wallet,
    is_datastore,
)
from strongroom.operators import audits
from strongroom.operators.history import get_current_versions
from strongroom.operators.joins import anti_join
from strongroom.operators.rows import get_latest_rows
from strongroom.sources.literals import create_literal_df

LAST_LOAD = datetime(2025, 3, 1)


def duplicate_key_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The keys that a hub or link holds more than once for one source system."""
    hubs_and_links_df = Wallet(spark, data_dir, out_dir).families("hub", "link")
    return audits.find_duplicate_keys(
        hubs_and_links_df, ["family", "datastore", HASH_KEY]
    )


def hash_key_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find hub records without a valid one-to-one mapping between hash key and business key."""
    hubs_df = Wallet(spark, data_dir, out_dir).table("vault_hubs")
    return audits.find_hash_key_issues(
        hubs_df, HASH_KEY, "business_key", per=["datastore"]
    )


def link_orphan_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find link parent keys missing from their hubs, with the link row count and first load time for each."""
    wallet = Wallet(spark, data_dir, out_dir)
    parent_refs_df = (
        wallet.table("vault_links")
        .unpivot(
            ["datastore", "load_ts"], list(PARENT_HUBS), "parent_column", "missing_key"
        )
        .dropna(subset="missing_key")
        .groupBy("datastore", "parent_column", "missing_key")
        .agg(count("*").alias("link_rows"), F.min("load_ts").alias("first_load_ts"))
        .withColumn("hub", map_lookup("parent_column", PARENT_HUBS))
    )
    hubs_df = wallet.table("vault_hubs").withColumnsRenamed(
        {"datastore": "hub", HASH_KEY: "missing_key"}
    )
    return (
        anti_join(parent_refs_df, hubs_df, ["missing_key", "hub"], unique=True)
        .select(*parent_refs_df.columns)
        .drop("hub")
    )


def satellite_coverage_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each satellite, count orphan keys and parent keys with no current satellite row."""
    wallet = Wallet(spark, data_dir, out_dir)
    satellites_by_parent = {
        parent: [
            name for name, satellite in SATELLITES.items() if satellite.parent == parent
        ]
        for parent in {satellite.parent for satellite in SATELLITES.values()}
    }
    parents_df = wallet.families("hub", "link").withColumn(
        "datastore", explode(map_lookup("datastore", satellites_by_parent))
    )
    coverage_df = audits.compute_key_coverage(
        wallet.table("vault_sats"), parents_df, HASH_KEY, per=["datastore"]
    )
    satellite_names_df = create_literal_df(
        spark, [{"datastore": name} for name in SATELLITES], "datastore string"
    )
    return satellite_names_df.join(coverage_df, "datastore", "left").fillna(0)


def current_flag_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find satellite keys with inconsistent current flags."""
    versions_df = Wallet(spark, data_dir, out_dir).stack("vault_sats")
    issues_df = audits.flag_issues(
        versions_df,
        VERSION_KEYS,
        is_datastore(SNAPSHOT_SATELLITE),
        STORED_CONTROL_COLUMNS,
    )
    return issues_df.select(
        "datastore", HASH_KEY, "ax_sub_sequence", "issue", "row_count", "current_rows"
    )


def checksum_drift_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find changes that loading the batch would miss or falsely detect because checksum and payload disagree."""
    wallet = Wallet(spark, data_dir, out_dir)
    target_df = wallet.matchable("vault_sats")
    source_df = wallet.matchable("staged_sats")
    findings_df = audits.detect_checksum_drift(
        target_df, source_df, MATCH_KEYS, PAYLOAD_COLUMNS
    )
    return findings_df.select(
        "staged_record_id", "current_record_id", "datastore", HASH_KEY, "finding"
    )


def landing_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    due_before: datetime = LAST_LOAD,
) -> DataFrame:
    """Reconcile transactions landed before ``due_before`` against the vault and return the mismatches."""
    wallet = Wallet(spark, data_dir, out_dir)
    landed_df = (
        wallet.table("landed_transactions")
        .where(
            col("transaction_no").isNotNull()
            & (col("landed_ts") < timestamp_ntz_literal(due_before))
        )
        .select("transaction_no", *CHANGE_ORDER, col("status").alias("landed_status"))
    )
    latest_df = get_latest_rows(landed_df, ["transaction_no"], CHANGE_ORDER).withColumn(
        HASH_KEY, hash_key("transaction_no")
    )
    hub_keys_df = (
        wallet.vault("hub_transaction")
        .where((col("ai_src_system") == MAIN_SYSTEM) & col(HASH_KEY).isNotNull())
        .select(HASH_KEY)
        .distinct()
        .withColumn("in_hub", lit(True))
    )
    current_df = get_current_versions(
        wallet.vault("sat_transaction"), HASH_KEY, ["status"]
    ).select(
        HASH_KEY,
        col("status").alias("vault_status"),
        lit(True).alias("has_current_row"),
    )
    finding = (
        when(col("transaction_no").isNull(), "not_landed")
        .when(col("in_hub").isNull(), "not_in_hub")
        .when(col("has_current_row").isNull(), "no_current_row")
        .when(is_distinct("landed_status", "vault_status"), "status_differs")
    )
    return (
        latest_df.join(hub_keys_df, HASH_KEY, "full")
        .join(current_df, HASH_KEY, "left")
        .select(
            HASH_KEY,
            finding.alias("finding"),
            "transaction_no",
            "landed_status",
            "vault_status",
        )
        .where(col("finding").isNotNull())
    )
