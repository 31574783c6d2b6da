"""Tests for the tables that jobs write to the warehouse and for rerun idempotency."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from strongroom.jobs import (
    audits,
    backfills,
    flows,
    loading,
    maintenance,
    marts,
    staging,
)
from strongroom.jobs.wallet import (
    ACCOUNT_PAYLOADS,
    LINKS,
    PARENT_HUBS,
    SATELLITES,
    Wallet,
)
from strongroom.operators.rows import stack
from strongroom.sources.tables import StoredTable
from tests.support import to_multiset


@pytest.fixture
def run(spark, dirty_dir, warehouse):
    return lambda job: job(spark, dirty_dir, warehouse.root.path)


@pytest.fixture
def wallet(spark, dirty_dir):
    return Wallet(spark, dirty_dir)


@pytest.fixture
def shared(spark, dirty_dir, warehouse):
    """Return a wallet backed by the warehouse that the jobs write to."""
    return Wallet(spark, dirty_dir, warehouse.root.path)


def read_stacked_tables(warehouse, dataset):
    return stack(
        {name: warehouse.read(dataset, name) for name in warehouse.names(dataset)},
        "datastore",
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.multi_system_hub_load,
        staging.multi_source_hub_load,
        maintenance.missing_parent_repair,
        maintenance.checksum_repair,
    ],
)
def test_rerun_returns_no_rows(run, job):
    assert not run(job).isEmpty()
    assert run(job).isEmpty()


@pytest.mark.parametrize(
    "job", [maintenance.current_flag_repair, maintenance.satellite_compaction]
)
def test_repairs_preserve_schema_and_payload_and_are_idempotent(
    run, wallet, shared, job
):
    run(job)
    stored_df = shared.table("vault_sats")
    assert stored_df.dtypes == wallet.table("vault_sats").dtypes
    assert to_multiset(stored_df.drop("ai_current_flag")) < to_multiset(
        wallet.table("vault_sats").drop("ai_current_flag")
    )
    run(job)
    assert to_multiset(shared.table("vault_sats")) == to_multiset(stored_df)


@pytest.mark.parametrize(
    ("job", "side_table"),
    [
        (maintenance.load_rollback, "rolled_back"),
        (maintenance.history_archive, "archive"),
    ],
)
def test_interruption_and_reruns_do_not_lose_or_duplicate_moved_rows(
    run, wallet, shared, monkeypatch, job, side_table
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "replace", raise_interrupt)
        run(job)
    run(job)
    run(job)

    retained_df = shared.table("vault_sats").drop("ai_current_flag")
    moved_df = read_stacked_tables(shared.warehouse, side_table).to(retained_df.schema)
    assert to_multiset(moved_df)
    assert to_multiset(retained_df) + to_multiset(moved_df) == to_multiset(
        wallet.table("vault_sats").drop("ai_current_flag")
    )


def test_erasure_removes_personal_values_from_data_files(spark, run, warehouse):
    erased_df = run(maintenance.account_erasure).where("erased")
    erased_keys = [row.kh_key for row in erased_df.collect()]
    assert (
        warehouse.read("erasure", "erased_keys").agg(F.sum("erased_rows")).first()[0]
        == len(erased_keys)
        > 0
    )

    for name in maintenance.PERSONAL_SATELLITES:
        files = map(
            str,
            Path(warehouse.table("vault_sats", name).folder.path).rglob("*.parquet"),
        )
        on_disk_df = spark.read.parquet(*files).where(col("kh_key").isin(erased_keys))
        assert on_disk_df.dropna(
            how="all", subset=list(ACCOUNT_PAYLOADS[name])
        ).isEmpty()


def test_hash_key_migration_migrates_or_quarantines_every_link(run, warehouse):
    key_mapping_df = run(maintenance.hash_key_migration)
    link_df = warehouse.read("migration", "lnk_payment")
    quarantine_df = warehouse.read("migration", "lnk_payment_quarantine")
    assert to_multiset(link_df.drop("ai_src_system", "load_ts")) == to_multiset(
        key_mapping_df.where("new_key IS NOT NULL").drop("old_key")
    )
    assert to_multiset(quarantine_df.select("record_id")) == to_multiset(
        key_mapping_df.where("new_key IS NULL").select("record_id")
    )


def test_held_links_are_loaded_once_their_parents_arrive(
    spark, run, dirty_dir, wallet, warehouse, tmp_path
):
    outcome_counts = dict(
        run(loading.link_load_parent_check).groupBy("outcome").count().collect()
    )
    held_df = warehouse.read("held", "lnk_payment")
    assert held_df.count() == outcome_counts["held"]
    link_df = warehouse.read("vault_links", "lnk_payment")
    assert (
        link_df.count()
        == wallet.vault("lnk_payment").count() + outcome_counts["inserted"]
    )

    next_day_dir = shutil.copytree(
        dirty_dir, tmp_path / "next day", ignore=shutil.ignore_patterns("staged_*")
    )
    wallet.table("staged_links").limit(0).write.parquet(
        str(next_day_dir / "staged_links.parquet")
    )
    parent_columns = [
        col(parent).alias(PARENT_HUBS[parent]) for parent in LINKS["lnk_payment"]
    ]
    held_df.unpivot([], parent_columns, "datastore", "kh_key").write.parquet(
        str(next_day_dir / "staged_hubs.parquet")
    )

    retried_df = loading.link_load_parent_check(
        spark, str(next_day_dir), warehouse.root.path
    )
    assert not retried_df.where("outcome = 'inserted'").isEmpty()
    assert warehouse.read("held", "lnk_payment").dropna(subset="kh_key").isEmpty()


def test_invalid_merchant_lines_are_quarantined_with_raw_text(run, wallet, warehouse):
    invalid_df = run(staging.merchant_file_ingest).dropna(subset="problem")
    expected_df = (
        wallet.table("landed_merchants")
        .distinct()
        .join(invalid_df, "record_id")
        .select("line", "problem")
    )
    assert to_multiset(
        warehouse.read("quarantine", "landed_merchants").select("line", "problem")
    ) == to_multiset(expected_df)
    assert {row.problem for row in expected_df.collect()} == {
        "empty",
        "field_count",
        "header",
        "no_key",
        "bad_date",
    }


def test_landing_stores_payloads_and_quarantines_null_transaction_numbers(
    run, wallet, warehouse
):
    run(staging.transactions_landing_to_vault)
    landed_df = wallet.table("landed_transactions")
    assert to_multiset(
        warehouse.read("quarantine", "landed_transactions")
    ) == to_multiset(landed_df.where("transaction_no IS NULL"))
    for name in ("sat_transaction", "sat_payment"):
        columns = ["record_id", *SATELLITES[name].payload]
        inserted_rows = set(
            warehouse.read("vault_sats", name)
            .dropna(subset="stored_at")
            .select(*columns)
            .collect()
        )
        assert inserted_rows and inserted_rows <= set(
            landed_df.select(*columns).collect()
        )
    assert run(staging.transactions_landing_to_vault).where("is_new").isEmpty()


def test_vault_load_with_same_run_id_returns_same_report(spark, dirty_dir, warehouse):
    first_report = to_multiset(
        flows.vault_load(spark, dirty_dir, warehouse.root.path, run_id="night")
    )
    assert (
        to_multiset(
            flows.vault_load(spark, dirty_dir, warehouse.root.path, run_id="night")
        )
        == first_report
    )
    assert warehouse.columns("vault_sats", "sat_account_card")[-3:] == [
        "card_kind",
        "card_last4",
        "stored_at",
    ]


def test_jobs_share_warehouse_state_and_erasure_propagates_to_live_tables(
    spark, sample_dir, warehouse
):
    def run(job):
        return job(spark, data_dir, warehouse.root.path)

    data_dir = str(sample_dir / "sf0.01")
    wallet = Wallet(spark, data_dir)
    shared = Wallet(spark, data_dir, warehouse.root.path)
    name = "sat_account_personal"
    columns = list(ACCOUNT_PAYLOADS["sat_account_personal"])
    report_df = run(flows.vault_load)
    inserted_count = report_df.where(col("tgt_datastore_nm") == name).first().inserted
    assert (
        inserted_count
        and shared.vault(name).count() == wallet.vault(name).count() + inserted_count
    )
    assert to_multiset(
        shared.warehouse.read("reports", "loads").drop("stored_at")
    ) == to_multiset(report_df.select(report_df.columns[:6]))

    assert to_multiset(run(audits.current_flag_audit))
    run(maintenance.current_flag_repair)
    assert run(audits.current_flag_audit).isEmpty()

    run(backfills.satellite_backfill)
    is_erased = col("kh_key").isin(
        [
            row.kh_key
            for row in run(maintenance.account_erasure).where("erased").collect()
        ]
    )
    for df in (
        shared.vault(name),
        shared.warehouse.read("backfill", name),
        run(marts.account_current_dimension),
    ):
        with_payload_df = df.dropna(
            how="all", subset=[column for column in columns if column in df.columns]
        )
        assert (
            to_multiset(df.where(is_erased))
            and to_multiset(with_payload_df)
            and with_payload_df.where(is_erased).isEmpty()
        )


@pytest.mark.parametrize(
    ("job", "loads"), [(flows.link_flow, 2), (loading.partitioned_satellite_load, 4)]
)
def test_loads_write_report_rows(run, warehouse, job, loads):
    run(job)
    assert warehouse.read("reports", "loads").dropna(subset="modified").count() == loads


def test_rejected_load_is_logged_and_leaves_satellite_unchanged(
    spark, dirty_dir, wallet, tmp_path, caplog
):
    duplicates_dir = shutil.copytree(
        dirty_dir, tmp_path / "doubled", ignore=shutil.ignore_patterns("staged_sats*")
    )
    changes_df = wallet.table("vault_sats").withColumn("ah_checksum", lit("changed"))
    changes_df.union(changes_df).write.parquet(
        str(duplicates_dir / "staged_sats.parquet")
    )
    assert to_multiset(
        loading.satellite_load(spark, str(duplicates_dir))
    ) == to_multiset(wallet.vault("sat_account_financial"))
    assert "sat_account_financial was refused" in caplog.text


@pytest.mark.parametrize(
    ("job", "dataset", "payloads", "origin"),
    [
        (
            staging.stage_account_satellites,
            "staging",
            ACCOUNT_PAYLOADS,
            "landed_accounts",
        ),
        (backfills.satellite_backfill, "backfill", ACCOUNT_PAYLOADS, "landed_accounts"),
        (
            maintenance.satellite_split,
            "split",
            maintenance.TRANSACTION_SPLIT,
            "vault_sats",
        ),
    ],
)
def test_each_stored_satellite_contains_only_its_own_payload(
    run, wallet, warehouse, job, dataset, payloads, origin
):
    run(job)
    for name, payload in payloads.items():
        stored_df = warehouse.read(dataset, name)
        assert {column for columns in payloads.values() for column in columns} & set(
            stored_df.columns
        ) == set(payload)
        stored_rows, source_rows = (
            set(to_multiset(df.select("record_id", *payload)))
            for df in (stored_df, wallet.table(origin))
        )
        assert stored_rows and stored_rows <= source_rows


def test_duplicate_key_repair_moves_duplicates_to_side_table(run, wallet, warehouse):
    def collect_record_keys(df):
        return set(to_multiset(df.select("datastore", "record_id")))

    retained_keys = collect_record_keys(run(maintenance.duplicate_key_repair))
    moved_keys = collect_record_keys(read_stacked_tables(warehouse, "duplicates"))
    assert (
        moved_keys
        and retained_keys.isdisjoint(moved_keys)
        and retained_keys | moved_keys
        == collect_record_keys(wallet.families("hub", "link"))
    )
