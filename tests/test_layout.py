"""Tests that loads read and write only the files needed to apply their changes."""

from datetime import datetime

import pytest

from strongroom import (
    AmbiguousBatchError,
    ControlColumns,
    load_link_satellite,
    load_satellite,
)
from strongroom.jobs import flows
from strongroom.operators.joins import BROADCAST_SETTING
from strongroom.operators.satellites import SatelliteRule
from strongroom.plans.loads import LoadCounts, append_new_keys, merge_satellite
from tests.support import to_multiset, configured, list_data_files, get_physical_plan

SAT = "kh string, ah_checksum string, ai_current_flag int, load_ts "
DATED_SCHEMA = SAT + "timestamp_ntz"
JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2025, month, 1) for month in (1, 2, 3, 4))
HISTORY = [
    ("old", "w", 0, JANUARY),
    ("old", "x", 1, JANUARY),
    ("mid", "x", 1, FEBRUARY),
    ("new", "x", 1, MARCH),
]
BATCH = [
    ("mid", "y", 1, APRIL),
    ("new", "x", 1, APRIL),
    ("newer", "x", 1, APRIL),
    ("undated", "x", 1, None),
]


def create_populated_table(warehouse, df):
    table = warehouse.table("vault", "sat")
    table.create(df.schema)
    merge_satellite(table, df, SatelliteRule("kh"))
    return table


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "timestamp", "date"])
def test_merge_rewrites_only_partition_with_newly_closed_row(
    spark, frame, warehouse, time_type
):
    target = frame(SAT + time_type, *HISTORY)
    batch = frame(SAT + time_type, *BATCH)
    table = create_populated_table(warehouse, target)
    files_before = set(table.read().inputFiles())

    # Rows are located by their stored partition, even if this load would partition them differently.
    alternate_rule = SatelliteRule("kh", control=ControlColumns(load_time="loaded_at"))
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert merge_satellite(table, batch, alternate_rule) == LoadCounts(
            inserted=3, closed=1
        )
    (replaced_file,) = files_before - set(table.read().inputFiles())
    assert "=1_2025-02/" in replaced_file
    assert to_multiset(table.read()) == to_multiset(load_satellite(target, batch, "kh"))
    assert merge_satellite(table, batch, SatelliteRule("kh")) == LoadCounts()


def test_unchanged_or_rejected_batch_writes_no_files_and_new_keys_append_one(
    frame, warehouse
):
    table = create_populated_table(warehouse, frame(DATED_SCHEMA, *HISTORY))
    files_on_disk = list_data_files(table.folder.path)
    active_files = set(table.read().inputFiles())
    assert (
        merge_satellite(
            table, frame(DATED_SCHEMA, *HISTORY[1:]), SatelliteRule("kh"), "night"
        )
        == LoadCounts()
    )
    with pytest.raises(AmbiguousBatchError):
        merge_satellite(table, frame(DATED_SCHEMA, *BATCH, *BATCH), SatelliteRule("kh"))
    assert list_data_files(table.folder.path) == files_on_disk

    assert merge_satellite(
        table, frame(DATED_SCHEMA, *BATCH[1:3]), SatelliteRule("kh")
    ) == LoadCounts(inserted=1)
    assert (
        active_files < set(table.read().inputFiles())
        and len(list_data_files(table.folder.path) - files_on_disk) == 1
    )


def test_payload_is_not_shuffled(frame, warehouse, monkeypatch):
    table = create_populated_table(warehouse, frame(DATED_SCHEMA, *HISTORY))
    plans = []
    monkeypatch.setattr(
        table,
        "replace_parts",
        lambda partitions, df, *_: plans.append(get_physical_plan(df)) or {},
    )
    merge_satellite(table, frame(DATED_SCHEMA, *BATCH), SatelliteRule("kh"))
    assert (
        plans[0].count("BroadcastHashJoin") == plans[0].count("Join ") == 2
        and "Window" not in plans[0]
    )


@pytest.mark.parametrize("broadcast_rows", ["1000", "0"])
def test_snapshot_merge_covers_all_monthly_partitions(
    spark, frame, warehouse, broadcast_rows
):
    dirty_rows = [
        ("mid", "y", 1, JANUARY),
        ("mid", "z", 1, MARCH),
        (None, None, 1, MARCH),
    ]
    target = frame(DATED_SCHEMA, *HISTORY, *dirty_rows)
    batch = frame(DATED_SCHEMA, *BATCH, *dirty_rows[2:] * 2)
    table = create_populated_table(warehouse, target)
    with configured(spark, {BROADCAST_SETTING: broadcast_rows}):
        assert merge_satellite(
            table, batch, SatelliteRule("kh", snapshot=True)
        ) == LoadCounts(inserted=6, closed=4)
    assert to_multiset(table.read()) == to_multiset(
        load_link_satellite(target, batch, "kh")
    )


def test_hub_load_prunes_partitions_of_other_source_systems(
    spark, frame, dirty_dir, warehouse
):
    flows.hub_flow(spark, dirty_dir, warehouse.root.path)
    hub = warehouse.table("vault_hubs", "hub_account")
    other_system_files = [
        file
        for file in list_data_files(hub.folder.path)
        if not file.parent.name.endswith("=1")
    ]
    for file in other_system_files:
        file.write_text("deliberately corrupt, made up for this test")
    new_key_df = frame("kh_key string, ai_src_system int", ("new", 1)).to(hub.schema)
    assert other_system_files and append_new_keys(
        hub, new_key_df, "kh_key", 1
    ) == LoadCounts(inserted=1)
