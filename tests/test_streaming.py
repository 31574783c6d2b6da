"""Tests that streaming loads give the same result regardless of micro-batch boundaries and restarts."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from strongroom.jobs import live, streams_sql
from strongroom.jobs.wallet import SCHEMAS, Wallet
from strongroom.operators.rows import stack
from strongroom.sources.files import Folder
from strongroom.streaming.batches import read_inbox
from tests.support import assert_matches_sql, to_multiset, list_data_files, run_sql

LOADS = [
    (live.hubs, "landed_transactions", "record_id", streams_sql.STREAM_HUB_LOAD),
    (
        live.payment_link,
        "landed_transactions",
        "record_id",
        streams_sql.STREAM_LINK_LOAD,
    ),
    (
        live.transaction_satellite,
        "landed_transactions",
        "record_id",
        streams_sql.STREAM_SATELLITE_LOAD,
    ),
    (
        live.mandate_satellite,
        "landed_mandates",
        "snapshot_date",
        streams_sql.STREAM_LINK_SATELLITE_LOAD,
    ),
    (
        live.arrivals,
        "landed_transactions",
        "record_id",
        streams_sql.STREAM_ARRIVAL_MONITOR,
    ),
]


class Stopped(BaseException):
    """Raised to simulate process termination."""


def assert_loaded(load, build, data_dir, sql):
    since_version = 1 if build in (live.hubs, live.payment_link) else 0
    loaded_df = stack(
        {name: table.added_since(since_version) for name, table in load.tables.items()},
        "datastore",
    )
    assert_matches_sql(loaded_df.select(*run_sql(data_dir, sql)[0]), data_dir, sql)


@pytest.mark.parametrize(
    ("build", "feed", "order", "sql"), LOADS, ids=[load[0].__name__ for load in LOADS]
)
def test_batch_is_applied_exactly_once_despite_crash_after_each_commit(
    spark, dirty_dir, monkeypatch, build, feed, order, sql
):
    wallet = Wallet(spark, dirty_dir)
    load = build(wallet)
    original_create_text = Folder.create_text

    def commit_and_crash(*args):
        original_create_text(*args)
        raise Stopped

    def apply_with_retry(batch_df, load_id):
        while True:
            try:
                return build(wallet).apply(batch_df, load_id)
            except Stopped:
                continue

    monkeypatch.setattr(Folder, "create_text", commit_and_crash)
    replace(load, apply=apply_with_retry).replay(
        wallet.table(feed), order, deliveries=2
    )
    assert_loaded(build(wallet), build, dirty_dir, sql)


@pytest.mark.parametrize(
    ("build", "sql"),
    [
        (live.hubs, streams_sql.STREAM_HUB_LOAD),
        (live.arrivals, streams_sql.STREAM_ARRIVAL_MONITOR),
    ],
    ids=["hubs", "arrivals"],
)
def test_stream_resumes_after_crash_and_deduplicates_across_batches(
    spark, dirty_dir, tmp_path, build, sql
):
    wallet = Wallet(spark, dirty_dir)
    inbox_dir = tmp_path / "inbox"
    checkpoint_dir = str(tmp_path / "progress")
    landed_df = wallet.table("landed_transactions")
    load_ids = []

    def run_stream(crash: bool):
        def apply_batch(batch_df, load_id):
            load_ids.append(load_id)
            build(wallet).apply(batch_df, load_id)
            if crash:
                raise RuntimeError("made-up crash")

        stream_df = read_inbox(spark, str(inbox_dir), SCHEMAS["landed_transactions"])
        writer = replace(build(wallet), apply=apply_batch).writer(
            stream_df, checkpoint_dir
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    landed_df.where("record_id > 70").write.parquet(str(inbox_dir / "first"))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_stream(crash=True)
    landed_df.write.parquet(str(inbox_dir / "second"))
    run_stream(crash=False)

    assert load_ids[0] == load_ids[1] != load_ids[2]
    assert checkpoint_dir not in load_ids[0]
    assert_loaded(build(wallet), build, dirty_dir, sql)


@pytest.mark.parametrize(
    ("build", "feed", "order", "sql"), LOADS[2:4], ids=["changes", "snapshots"]
)
def test_replaying_feed_in_new_stream_leaves_satellite_unchanged(
    spark, dirty_dir, build, feed, order, sql
):
    wallet = Wallet(spark, dirty_dir)
    for _ in range(2):
        build(wallet).replay(wallet.table(feed), order, deliveries=1)
    assert_loaded(build(wallet), build, dirty_dir, sql)


def test_stale_changes_are_written_to_side_table(spark, dirty_dir):
    wallet = Wallet(spark, dirty_dir)
    landed_df = wallet.table("landed_transactions")
    live.transaction_satellite(wallet).replay(landed_df, "record_id", deliveries=4)

    changes = set(
        landed_df.select("record_id", "transaction_no", "changed_ts").dropna().collect()
    )
    stale_ids = [
        (record_id,)
        for record_id, key, ts in changes
        if any(
            other_key == key and other_id < record_id and other_ts > ts
            for other_id, other_key, other_ts in changes
        )
    ]
    assert stale_ids and to_multiset(
        wallet.warehouse.read("stale", "sat_transaction").select("record_id")
    ) == to_multiset(stale_ids)


def test_deduplicates_across_batch_boundary_and_purges_replaced_files(spark, dirty_dir):
    single_batch_wallet = Wallet(spark, dirty_dir)
    split_batch_wallet = Wallet(spark, dirty_dir)
    landed_df = single_batch_wallet.table("landed_transactions")
    load = live.transaction_satellite(single_batch_wallet)
    load.apply(load.prepare(landed_df), "all")
    stale_df = single_batch_wallet.warehouse.read("stale", "sat_transaction")

    load = live.transaction_satellite(split_batch_wallet)
    boundary = sorted(stale_df.collect())[3].record_id
    for comparison in ("<=", ">="):
        load.apply(
            load.prepare(landed_df.where(f"record_id {comparison} {boundary}")),
            comparison,
        )
    assert to_multiset(
        split_batch_wallet.warehouse.read("stale", "sat_transaction")
    ) == to_multiset(stale_df)
    assert_loaded(
        load, live.transaction_satellite, dirty_dir, streams_sql.STREAM_SATELLITE_LOAD
    )
    assert len(list_data_files(load.table.folder.path)) == len(
        load.table.read().inputFiles()
    )


def test_split_snapshot_matches_full_snapshot_and_stale_snapshot_goes_to_side_table(
    spark, dirty_dir
):
    wallet = Wallet(spark, dirty_dir)
    landed_df = wallet.table("landed_mandates")
    load = live.mandate_satellite(wallet)
    first_batch_filter = "snapshot_date < '2025-03-23' OR record_id % 3 = 0"
    stale_df = landed_df.where("snapshot_date = '2025-03-09'").dropna().limit(1)
    for batch_id, batch_df in enumerate(
        [
            landed_df.where(first_batch_filter),
            landed_df.where(f"NOT ({first_batch_filter})"),
            stale_df,
            stale_df,
        ]
    ):
        load.apply(load.prepare(batch_df), str(batch_id))
    assert_loaded(
        load, live.mandate_satellite, dirty_dir, streams_sql.STREAM_LINK_SATELLITE_LOAD
    )
    assert to_multiset(
        wallet.warehouse.read("stale", "sat_mandate").select("record_id")
    ) == to_multiset(stale_df.select("record_id"))
