"""Tests for loading Spark catalog tables by name."""

from uuid import uuid4

import pytest

from strongroom import (
    AmbiguousBatchError,
    Catalog,
    InvalidSpecError,
    load_satellite,
    load_table,
)
from strongroom.operators.satellites import SatelliteRule
from strongroom.plans.loads import LoadCounts, append_new_keys, merge_satellite
from strongroom.sources.files import Folder
from tests.support import to_multiset, list_data_files

HUB = "kh string, ai_src_system int, business_key string"
SAT = "kh string, ah_checksum string, ai_current_flag int"


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder",
        {"folder": str(tmp_path / "it's 100% odd")},
    )
    return name


@pytest.fixture
def load(spark, database):
    """Return a function that loads the ``target`` table from ``source``."""
    defaults = {
        "src_dataset_nm": database,
        "src_datastore_nm": "source",
        "src_datastore_hashkey_nm": "kh",
        "tgt_dataset_nm": database,
        "tgt_datastore_nm": "target",
        "tgt_datastore_hashkey_nm": "kh",
    }
    return lambda **overrides: load_table(spark, **defaults | overrides)


def test_appends_view_to_partitioned_hub(spark, frame, database, load):
    frame(HUB, ("a", 1, "A"), ("b", 2, "B")).write.partitionBy(
        "ai_src_system"
    ).saveAsTable(f"{database}.target")
    spark.sql(
        f"CREATE VIEW {database}.source (business_key, id, ai_src_system) AS VALUES ('A', 'a', 1), ('B', 'b', 1)"
    )
    parameters = {
        "project_id": "spark_catalog",
        "src_datastore_hashkey_nm": "id",
        "table_type": "HUB",
    }

    assert load(**parameters, tgt_partition_id="1") == LoadCounts(inserted=1)
    assert load(**parameters, tgt_partition_id=1) == LoadCounts()
    assert to_multiset(spark.table(f"{database}.target")) == to_multiset(
        [("a", "A", 1), ("b", "B", 2), ("b", "B", 1)]
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_satellite_load_preserves_table_name_schema_and_format(
    spark, frame, database, load, tmp_path, file_format
):
    frame(SAT, ("a", "x", 1), ("b", "x", 1)).write.format(file_format).saveAsTable(
        f"{database}.target"
    )
    frame(SAT, ("a", "y", 1)).write.saveAsTable(f"{database}.source")

    assert load(table_type="Sat").modified == 2
    assert load(table_type="sat_lnk") == LoadCounts(closed=1)
    assert spark.table(f"{database}.target").dtypes == frame(SAT).dtypes
    assert to_multiset(spark.table(f"{database}.target")) == to_multiset(
        [("a", "x", 0), ("a", "y", 1), ("b", "x", 0)]
    )
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize(
    ("parameters", "error"),
    [
        ({"table_type": "sat"}, AmbiguousBatchError),
        ({"table_type": "satellite"}, InvalidSpecError),
        ({"table_type": "hub"}, InvalidSpecError),
        ({"table_type": "hub", "tgt_partition_id": 1}, InvalidSpecError),
        ({"table_type": "sat_subseq"}, InvalidSpecError),
        ({"table_type": "sat", "src_datastore_nm": "absent"}, InvalidSpecError),
        ({"table_type": "sat", "tgt_dataset_nm": "absent"}, InvalidSpecError),
        ({"table_type": "sat", "project_id": "absent-catalog"}, InvalidSpecError),
        ({"table_type": "sat", "tgt_datastore_hashkey_nm": "absent"}, InvalidSpecError),
    ],
)
def test_invalid_load_leaves_target_unchanged(
    spark, frame, database, load, parameters, error
):
    frame(SAT, ("a", "x", 1)).write.saveAsTable(f"{database}.target")
    frame(SAT, ("a", "y", 1), ("a", "y", 1), ("b", "y", 1)).write.saveAsTable(
        f"{database}.source"
    )
    with pytest.raises(error):
        load(**parameters)
    assert to_multiset(spark.table(f"{database}.target")) == to_multiset(
        [("a", "x", 1)]
    )


LAYOUTS = {
    "partitioned": lambda writer: writer.partitionBy("month"),
    "by flag too": lambda writer: writer.partitionBy("ai_current_flag", "month"),
    "with buckets": lambda writer: writer.partitionBy("month").bucketBy(3, "kh"),
    "only buckets": lambda writer: writer.bucketBy(3, "kh"),
}
MONTHLY_SCHEMA = f"{SAT}, month string"
STORED = [
    (key, "x", 1, month)
    for key, month in zip(
        "abcde", ["jan", "it's 1/2", None, "calm", "may"], strict=True
    )
]
STAGED = [
    ("a", "y", 1, "may"),
    ("b", "y", 1, "new"),
    ("c", "y", 1, "new"),
    ("d", "x", 1, "new"),
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_satellite_load_preserves_layout_and_unchanged_partitions(
    spark, frame, database, load, tmp_path, layout
):
    table_name = f"{database}.target"
    LAYOUTS[layout](frame(MONTHLY_SCHEMA, *STORED).write).saveAsTable(table_name)
    frame(MONTHLY_SCHEMA, *STAGED).write.saveAsTable(f"{database}.source")
    columns = spark.catalog.listColumns(table_name)
    unchanged_files = {
        file for file in spark.table(table_name).inputFiles() if "=calm" in file
    }

    assert load(table_type="sat") == LoadCounts(inserted=3, closed=3)
    assert to_multiset(spark.table(table_name)) == to_multiset(
        load_satellite(
            frame(MONTHLY_SCHEMA, *STORED), frame(MONTHLY_SCHEMA, *STAGED), "kh"
        )
    )
    assert (
        spark.table(table_name).where("kh = 'b'").groupBy("kh").count().first()[1] == 2
    )
    assert spark.catalog.listColumns(table_name) == columns and unchanged_files <= set(
        spark.table(table_name).inputFiles()
    )
    assert len(spark.catalog.listTables(database)) == 2

    files_on_disk = list_data_files(tmp_path)
    assert load(table_type="sat") == LoadCounts()
    assert list_data_files(tmp_path) == files_on_disk


def test_failure_before_commit_exposes_no_partial_writes(
    spark, frame, database, monkeypatch
):
    frame(MONTHLY_SCHEMA, *STORED).write.partitionBy("month").saveAsTable(
        f"{database}.target"
    )
    table = Catalog(spark).table(database, "target")
    add_partitions = table._add_partitions

    def add_partitions_then_fail(partitions):
        add_partitions(partitions)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "_add_partitions", add_partitions_then_fail)
        merge_satellite(
            table, frame(MONTHLY_SCHEMA, *STAGED), SatelliteRule("kh"), "night"
        )
    assert to_multiset(table.read()) == to_multiset(STORED)
    for _ in range(2):
        assert merge_satellite(
            table, frame(MONTHLY_SCHEMA, *STAGED), SatelliteRule("kh"), "night"
        ) == LoadCounts(3, 3)


def test_satellite_load_rejects_unsupported_format_before_writing(
    frame, database, load
):
    frame(SAT, ("a", "x", 1)).write.format("json").saveAsTable(f"{database}.target")
    frame(SAT, ("a", "y", 1)).write.saveAsTable(f"{database}.source")
    with pytest.raises(InvalidSpecError, match="Parquet or ORC"):
        load(table_type="sat")


@pytest.mark.parametrize("partition_by", [[], ["ai_src_system"]])
def test_resumed_hub_load_inserts_no_duplicates(
    spark, frame, database, monkeypatch, partition_by
):
    frame(HUB, ("a", 1, "A")).write.partitionBy(partition_by).saveAsTable(
        f"{database}.target"
    )
    table = Catalog(spark).table(database, "target")
    move_files = Folder.move_data_files
    null_key_df = frame(HUB, (None, 1, "B"), (None, None, "C"))

    def move_files_then_fail(*folders):
        move_files(*folders)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_data_files", move_files_then_fail)
        append_new_keys(table, null_key_df, "kh", 1, load_id="night")
    for _ in range(2):
        assert append_new_keys(
            table, null_key_df, "kh", 1, load_id="night"
        ) == LoadCounts(inserted=2)
        assert to_multiset(table.read().select("business_key")) == to_multiset(
            [("A",), ("B",), ("C",)]
        )


def test_satellite_merge_is_idempotent_for_latest_load_id(spark, frame, database):
    frame(SAT, ("a", "x", 1)).write.saveAsTable(f"{database}.target")
    table = Catalog(spark).table(database, "target")
    null_key_df = frame(SAT, (None, "x", 1))
    for load_id, expected_count in [("monday", 2), ("monday", 2), ("tuesday", 3)]:
        assert merge_satellite(
            table, null_key_df, SatelliteRule("kh"), load_id
        ) == LoadCounts(inserted=1)
        assert table.read().count() == expected_count
