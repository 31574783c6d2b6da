"""Tests for hub and link loads."""

import pytest

from strongroom import ControlColumns, load_hub, load_link, load_same_as_link
from strongroom.operators.registers import get_register_inserts
from tests.support import to_multiset, get_physical_plan

HUB = "kh string, ai_src_system int"
TARGET = [("a", 1), ("b", 2), ("z", 1)]
SOURCE = [("a", 1), ("b", 1), ("c", 1), ("d", 1), ("d", 1), ("e", 2), (None, 1)]


@pytest.mark.parametrize("load", [load_hub, load_link, load_same_as_link])
def test_inserts_all_rows_with_keys_new_to_source_system(frame, load):
    assert to_multiset(
        load(frame(HUB, *TARGET), frame(HUB, *SOURCE), "kh", 1)
    ) == to_multiset(TARGET + SOURCE[1:])


def test_rerun_inserts_only_null_key_and_other_system_rows(frame):
    loaded = load_hub(frame(HUB, *TARGET), frame(HUB, *SOURCE), "kh", 1)
    assert to_multiset(
        get_register_inserts(loaded, frame(HUB, *SOURCE), "kh", 1)
    ) == to_multiset([("e", 2), (None, 1)])


def test_skips_existing_key_regardless_of_payload(frame):
    schema = HUB + ", business_key string"
    loaded = load_hub(
        frame(schema, ("a", 1, "old")), frame(schema, ("a", 1, "new")), "kh", 1
    )
    assert to_multiset(loaded) == to_multiset([("a", 1, "old")])


def test_key_and_system_columns_support_custom_names_and_types(frame):
    target = frame("kh long, an_src_system int", (1, 1))
    source = frame("an_src_system int, id int", (1, 1), (1, 2))
    loaded = load_link(
        target,
        source,
        "kh",
        1,
        source_key="id",
        control=ControlColumns(system="an_src_system"),
    )
    assert to_multiset(loaded) == to_multiset([(1, 1), (2, 1)])


def test_source_join_key_can_differ_from_inserted_key(frame):
    schema = HUB + ", former_kh string"
    source = frame(schema, ("b", 1, "a"), ("a", 1, "c"))
    inserts = get_register_inserts(
        frame(schema, ("a", 1, None)), source, "kh", 1, source_key="former_kh"
    )
    assert to_multiset(inserts) == to_multiset([("a", 1, "c")])


def test_source_system_is_required(frame):
    with pytest.raises(ValueError, match="source system"):
        load_hub(frame(HUB), frame(HUB), "kh", None)


def test_target_scan_prunes_columns_and_partitions(spark, frame, tmp_path):
    schema = HUB + ", business_key string"
    path = str(tmp_path / "hub")
    frame(schema, ("a", 1, "A"), ("b", 2, "B")).write.partitionBy(
        "ai_src_system"
    ).parquet(path)
    plan = get_physical_plan(
        get_register_inserts(
            spark.read.parquet(path), frame(schema, ("c", 1, "C")), "kh", 1
        )
    )
    assert "ReadSchema: struct<kh:string>" in plan
    assert "PartitionFilters: [isnotnull(ai_src_system" in plan
