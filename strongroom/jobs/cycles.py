"""Pipelines that run several jobs in sequence against a shared warehouse."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from strongroom.jobs import audits, flows, maintenance, marts
from strongroom.jobs.feeds import is_deletion, get_latest_account_records
from strongroom.jobs.payment_mart import (
    MEASURE_COLUMNS,
    GROUP_KEYS,
    SOURCES,
    PaymentMart,
)
from strongroom.jobs.wallet import HASH_KEY, Wallet
from strongroom.plans.flow import RunJournal
from strongroom.plans.loads import read_change_feed


def shared_vault_cycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the vault, audit and repair current flags, erase deleted accounts, and write the account dimension.

    The dimension includes each account's audit finding count (``flag_issues``) and an ``erased`` flag.
    """
    wallet = Wallet(spark, data_dir, out_dir)
    warehouse = wallet.warehouse
    job_args = (spark, data_dir, wallet.warehouse.root.path)
    flows.vault_load(*job_args)
    findings = warehouse.save(
        "audits", "current_flags", audits.current_flag_audit(*job_args)
    )
    maintenance.current_flag_repair(*job_args)
    maintenance.account_erasure(*job_args)

    issue_counts = findings.groupBy(HASH_KEY).agg(count("*").alias("flag_issues"))
    deletions = get_latest_account_records(wallet.table("landed_accounts")).select(
        HASH_KEY, is_deletion().alias("erased")
    )
    dimension = (
        marts.account_current_dimension(*job_args)
        .join(issue_counts, HASH_KEY, "left")
        .join(deletions, HASH_KEY, "left")
    )
    return warehouse.save(
        "mart", "dim_account", dimension.fillna({"flag_issues": 0, "erased": False})
    )


def payment_mart_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the vault, then incrementally refresh the payment facts and daily merchant totals from its changes.

    Builds the mart first if it does not exist. Returns the totals, each labeled ``new``, ``updated`` or ``same``.
    """
    wallet_flows = flows.WalletFlows(spark, data_dir, out_dir)
    mart = PaymentMart(wallet_flows.wallet)
    journal = RunJournal(wallet_flows.warehouse.root, uuid4().hex)
    if not mart.totals.exists():
        mart.build()
    previous_totals = mart.totals.read().select(
        struct(*GROUP_KEYS).alias("group"), struct(*MEASURE_COLUMNS).alias("before")
    )

    wallet_flows.store_targets()
    changes = {}
    for spec in [
        result.spec
        for result in wallet_flows.run(journal).results
        if result.outcome == "loaded"
    ]:
        table = wallet_flows.warehouse.table(*spec.target)
        load_id = journal.load_id(spec)
        changed_rows = (
            read_change_feed(table, load_id)
            if spec.rule.is_versioned
            else table.written_by(load_id)
        )
        changes[spec.tgt_datastore_nm] = changed_rows
    saved_changes = wallet_flows.warehouse.save_all("load_changes", changes)
    mart.refresh(
        {name: saved_changes[name] for name in SOURCES if name in saved_changes}
    )

    change_type = when(col("before").isNull(), "new").when(
        col("before") == struct(*MEASURE_COLUMNS), "same"
    )
    totals = (
        mart.totals.read()
        .withColumn("group", struct(*GROUP_KEYS))
        .join(previous_totals, "group", "left")
    )
    return totals.select(
        *GROUP_KEYS, *MEASURE_COLUMNS, change_type.otherwise("updated").alias("change")
    )
