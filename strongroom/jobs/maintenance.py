"""Jobs that repair, compact and restructure the stored vault.

When rows move between tables, the destination is committed first, so a failure between commits loses no data.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from strongroom.control import CONTROL
from strongroom.functions.columns import is_distinct, map_lookup
from strongroom.functions.hashing import checksum, derived_record_id, digest, hash_key
from strongroom.jobs.catalog_vault import CATALOG_FOLDER
from strongroom.jobs.feeds import business_keys, is_deletion, get_latest_account_records
from strongroom.jobs.wallet import (
    ACCOUNT_PAYLOADS,
    CHANGE_ORDER,
    HASH_KEY,
    LINKS,
    MAIN_SYSTEM,
    PARENT_HUBS,
    PAYMENT_BUSINESS_KEYS,
    SATELLITES,
    SNAPSHOT_DATES,
    SNAPSHOT_SATELLITE,
    STORED_CONTROL_COLUMNS,
    STORED_AT,
    VERSION_ORDER,
    Wallet,
    get_datastore_columns,
    is_datastore,
)
from strongroom.operators import maintenance
from strongroom.operators.backfill import split_versions
from strongroom.operators.joins import anti_join
from strongroom.operators.keyed import KeyedRows
from strongroom.operators.rows import get_latest_rows, stack
from strongroom.operators.satellites import SatelliteRule
from strongroom.plans.flow import FlowReport, LoadResult
from strongroom.plans.loads import merge_satellite
from strongroom.plans.specs import LoadSpec
from strongroom.session import run_in_parallel
from strongroom.sources.scratch import materialize
from strongroom.sources.tables import StoredTable

log = logging.getLogger(__name__)

ROLLBACK_SINCE = datetime(2025, 2, 23)
ARCHIVE_BEFORE = datetime(2025, 2, 1)
TRANSACTION_SPLIT = {
    "sat_transaction_state": ("status",),
    "sat_transaction_note": ("txn_ts", "memo"),
}
PERSONAL_SATELLITES = ("sat_account_personal", "sat_account_location")

_MEMBER = (HASH_KEY, "ax_sub_sequence")


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = ROLLBACK_SINCE,
) -> DataFrame:
    """Roll back satellite loads at or after ``since`` and restore the previous versions as current.

    Removed rows are written to a side table. The mandate satellite is skipped because its expirations are undated.
    """
    wallet = Wallet(spark, data_dir, out_dir)

    def roll_back(name: str, table: StoredTable) -> DataFrame:
        retained_df, removed_df = maintenance.roll_back(
            table.read(), _MEMBER, since, STORED_CONTROL_COLUMNS
        )
        wallet.warehouse.table("rolled_back", name).append(
            removed_df, f"{table.version}/{since}"
        )
        table.replace(retained_df)
        return table.read().select("record_id", *_MEMBER, "load_ts", "ai_current_flag")

    tables = wallet.stored_tables("vault_sats")
    return wallet.for_each(
        {name: tables[name] for name in tables if name != SNAPSHOT_SATELLITE}, roll_back
    )


def current_flag_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enforce at most one current row per satellite key and return every record with its old and new flag."""
    wallet = Wallet(spark, data_dir, out_dir)

    def repair(name: str, table: StoredTable) -> DataFrame:
        table.replace(
            maintenance.repair_flags(
                table.read(),
                _MEMBER,
                name == SNAPSHOT_SATELLITE,
                STORED_CONTROL_COLUMNS,
            )
        )
        return table.read(notes="old_flag int").select(
            "record_id", *_MEMBER, "old_flag", "ai_current_flag"
        )

    repaired_df = wallet.for_each(wallet.stored_tables("vault_sats"), repair)
    return repaired_df.select(
        "record_id", "datastore", *_MEMBER, "old_flag", "ai_current_flag"
    )


def checksum_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute satellite checksums from the payload columns and return the records whose checksum changed.

    A current row with a null checksum is never detected as changed, so its key gets no new versions until repaired.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    columns = [HASH_KEY, "ai_current_flag", "old_checksum", "ah_checksum"]

    def repair(name: str, table: StoredTable) -> DataFrame:
        table.replace(
            maintenance.repair_checksums(
                table.read(), _get_payload_columns(name, table)
            )
        )
        repaired_df = table.read(notes="old_checksum string")
        return repaired_df.where(is_distinct("old_checksum", "ah_checksum")).select(
            "record_id", *columns
        )

    changed_df = wallet.for_each(wallet.stored_tables("vault_sats", SATELLITES), repair)
    return changed_df.select("record_id", "datastore", *columns).distinct()


def duplicate_key_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Leave hubs and links one row per key and source system, so that joins to them no longer multiply rows.

    Later records of a key go to a side table. Returns the rows that remain.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    table_types = ["hub", "link"]

    def deduplicate(name: str, table: StoredTable) -> DataFrame:
        deduplicated_df = materialize(
            maintenance.deduplicate_keys(
                table.read(), [HASH_KEY], STORED_CONTROL_COLUMNS
            )
        )
        duplicates_df = maintenance.exclude_records(
            table.read(),
            deduplicated_df,
            [HASH_KEY, *STORED_CONTROL_COLUMNS.version_order],
        )
        wallet.warehouse.table("duplicates", name).append(
            duplicates_df, f"version {table.version}"
        )
        table.replace(deduplicated_df)
        return table.read().select("record_id", HASH_KEY, "ai_src_system")

    return stack(
        {
            name: wallet.for_each(wallet.stored_tables(f"vault_{name}s"), deduplicate)
            for name in table_types
        },
        "family",
    )


def missing_parent_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert missing parent keys into the hubs so that joins do not drop orphaned links, and return the new rows.

    Each inferred row takes the earliest ``load_ts`` of the links that reference it. Its business key comes from
    the transaction feed, if available.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    join_keys = [HASH_KEY, "datastore"]
    referenced_keys_df = (
        wallet.table("vault_links")
        .unpivot("load_ts", list(PARENT_HUBS), "parent", HASH_KEY)
        .dropna()
        .groupBy(HASH_KEY, map_lookup("parent", PARENT_HUBS).alias("datastore"))
        .agg(F.min("load_ts").alias("load_ts"))
    )
    landed_keys_df = (
        business_keys(wallet.table("landed_transactions"))
        .select("business_key", "datastore")
        .distinct()
    )
    inferred_df = (
        anti_join(
            referenced_keys_df, wallet.table("vault_hubs"), join_keys, unique=True
        )
        .join(
            landed_keys_df.withColumn(HASH_KEY, hash_key("business_key")),
            join_keys,
            "left",
        )
        .withColumns(
            {
                "ai_src_system": lit(MAIN_SYSTEM),
                "record_id": derived_record_id(*join_keys),
            }
        )
    )
    return wallet.add_to_hubs(inferred_df).select(
        "datastore", HASH_KEY, "ai_src_system", "load_ts", "business_key"
    )


def satellite_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the satellites by merging consecutive versions that have the same checksum."""
    wallet = Wallet(spark, data_dir, out_dir)
    columns = [*_MEMBER, "ah_checksum", "load_ts", "ai_current_flag"]

    def compact(name: str, table: StoredTable) -> DataFrame:
        table.replace(
            maintenance.compact(table.read(), _MEMBER, STORED_CONTROL_COLUMNS)
        )
        return table.read(notes="merged_versions long").select(
            "record_id", *columns, "merged_versions"
        )

    compacted_df = wallet.for_each(wallet.stored_tables("vault_sats"), compact)
    return compacted_df.select("record_id", "datastore", *columns, "merged_versions")


def history_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: datetime = ARCHIVE_BEFORE,
) -> DataFrame:
    """Archive versions superseded earlier than ``before`` and return every row labeled ``active`` or ``archive``."""
    wallet = Wallet(spark, data_dir, out_dir)
    columns = ["record_id", HASH_KEY, "load_ts", "ai_current_flag"]

    def archive_versions(name: str, active_table: StoredTable) -> DataFrame:
        archive_table = wallet.warehouse.table("archive", name)
        load_id = f"{active_table.version}/{before}"
        archive_table.append(
            maintenance.find_archivable_rows(
                active_table.read(), _MEMBER, before, STORED_CONTROL_COLUMNS
            ),
            load_id,
        )
        record_keys = [*_MEMBER, *STORED_CONTROL_COLUMNS.version_order]
        active_table.replace(
            maintenance.exclude_records(
                active_table.read(), archive_table.written_by(load_id), record_keys
            )
        )
        return stack(
            {
                "active": active_table.read().select(*columns),
                "archive": archive_table.read().select(*columns),
            },
            "store",
        )

    return wallet.for_each(wallet.stored_tables("vault_sats"), archive_versions).select(
        "store", "datastore", *columns
    )


def satellite_schema_evolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the ``memo`` column to the payment satellite, load the latest landed payments, and return the satellite.

    The new column and the recomputed checksums are committed together, so only real changes create new versions.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    name = "sat_payment"
    table = wallet.stored(name)
    landed_df = wallet.table("landed_transactions").dropna(subset="transaction_no")
    if "memo" not in table.schema.names:
        table.redefine(
            maintenance.add_payload_attribute(
                table.read(),
                _get_payload_columns(name, table),
                landed_df.schema["memo"],
            )
        )

    payload_columns = [*SATELLITES[name].payload, "memo"]
    link_key = digest(*PAYMENT_BUSINESS_KEYS.values())
    changes_df = landed_df.select(
        link_key.alias(HASH_KEY),
        col("landed_ts").alias("load_ts"),
        *CHANGE_ORDER,
        *payload_columns,
    )
    control_columns = {
        "ah_checksum": checksum(changes_df, payload_columns),
        "ai_current_flag": lit(1),
    }
    batch_df = materialize(
        get_latest_rows(changes_df, [HASH_KEY], CHANGE_ORDER)
        .drop("changed_ts")
        .withColumns(control_columns)
    )
    counts = merge_satellite(
        table, wallet.stamped(batch_df, table), SatelliteRule(HASH_KEY)
    )
    wallet.record(
        FlowReport([LoadResult(LoadSpec(tgt_datastore_nm=name), "loaded", counts)])
    )
    return table.read().select(*get_datastore_columns(name), "memo")


def satellite_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the transaction satellite by rate of change, dropping redundant versions from each new satellite."""
    wallet = Wallet(spark, data_dir, out_dir)
    versions = KeyedRows.of(
        wallet.vault("sat_transaction").dropna(subset=HASH_KEY),
        [HASH_KEY],
        VERSION_ORDER,
    ).without_copies()
    split_dfs = split_versions(versions, TRANSACTION_SPLIT, is_open=CONTROL.is_current)
    return stack(wallet.warehouse.save_all("split", split_dfs), "datastore").select(
        "datastore", "record_id", HASH_KEY, "load_ts", "ah_checksum", "ai_current_flag"
    )


def hash_key_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the payment link's hash keys from MD5 to SHA-256 and return the old-to-new key mapping.

    Business keys are looked up in the hubs. A link is quarantined if a parent's business key is missing or ambiguous.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    name = "lnk_payment"
    hub_keys_df = maintenance.build_key_mapping(
        wallet.table("vault_hubs"), [HASH_KEY, "datastore"], "business_key", "sha256"
    )
    hub_keys_df = wallet.warehouse.save("migration", "hub_key_map", hub_keys_df)
    parent_columns = LINKS[name]
    parent_lookups = {
        name: hub_keys_df.where(is_datastore(PARENT_HUBS[name])).select(
            HASH_KEY, "business_key"
        )
        for name in parent_columns
    }

    link_df = wallet.vault(name)
    has_new_key = col("new_key").isNotNull()
    new_parent_keys = [
        col("new_parents")[parent].alias(parent.replace("kh_", "new_"))
        for parent in parent_columns
    ]
    rekeyed_df = materialize(maintenance.rekey_link(link_df, parent_lookups, "sha256"))
    output_dfs = {
        name: rekeyed_df.where(has_new_key).select(
            "record_id",
            col("new_key").alias(HASH_KEY),
            "ai_src_system",
            "load_ts",
            "new_parents.*",
        ),
        f"{name}_quarantine": rekeyed_df.where(~has_new_key).select(*link_df.columns),
        f"{name}_key_map": rekeyed_df.select(
            "record_id", col(HASH_KEY).alias("old_key"), "new_key", *new_parent_keys
        ),
    }
    return wallet.warehouse.save_all("migration", output_dfs)[f"{name}_key_map"]


def account_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase the personal data (PII) of deleted accounts from every stored version, and record which keys were erased.

    This covers both PII satellites, their copies anywhere in the warehouse, and the marts and results derived
    from them. Files written by previous runs are not removed. Any that still contain the old values are logged
    in a warning, and erasure is complete only once the storage owner has deleted them.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    deleted_keys_df = materialize(
        get_latest_account_records(wallet.table("landed_accounts"))
        .where(is_deletion())
        .select(HASH_KEY)
    )
    pii_columns = [
        column for name in PERSONAL_SATELLITES for column in ACCOUNT_PAYLOADS[name]
    ]

    def erase_pii(table: StoredTable) -> None:
        columns = table.schema.names
        key_column = "kh_account" if "account_province" in columns else HASH_KEY
        columns_to_erase = [
            name for name in (*pii_columns, "account_province") if name in columns
        ]
        if columns_to_erase and key_column in columns:
            table.replace(
                maintenance.erase_attributes(
                    table.read().drop("erased"),
                    deleted_keys_df.toDF(key_column),
                    columns_to_erase,
                )
            )
            for folder in table.purge():
                log.warning(
                    "%s is no longer read but may still hold erased data", folder
                )

    satellites = wallet.stored_tables("vault_sats", PERSONAL_SATELLITES)
    warehouse = wallet.warehouse
    derived_tables = [
        warehouse.table(dataset, name)
        for dataset in warehouse.datasets()
        for name in warehouse.names(dataset)
        if dataset in ("mart", "results")
        or (name in PERSONAL_SATELLITES and dataset != "vault_sats")
    ]
    run_in_parallel(spark, erase_pii, [*satellites.values(), *derived_tables])
    if (catalog_dir := warehouse.root / CATALOG_FOLDER).exists():
        log.warning("the catalog tables in %s are not erased", catalog_dir.path)

    satellites_df = stack(
        {
            name: table.read(notes="erased boolean")
            for name, table in satellites.items()
        },
        "datastore",
    )
    erased_keys_df = (
        satellites_df.where("erased")
        .groupBy(HASH_KEY, "datastore")
        .agg(count("*").alias("erased_rows"))
    )
    warehouse.save("erasure", "erased_keys", erased_keys_df)
    return satellites_df.select(
        "datastore",
        "record_id",
        HASH_KEY,
        "ah_checksum",
        "ai_current_flag",
        "erased",
        *pii_columns,
    )


def _get_payload_columns(name: str, table: StoredTable) -> list[str]:
    """Return a stored satellite's payload columns in checksum order. Columns added later come last, as in the table."""
    added_columns = table.schema.names[table.schema.names.index(STORED_AT) + 1 :]
    return [
        *SATELLITES[name].payload,
        *(column for column in added_columns if column not in SNAPSHOT_DATES),
    ]
