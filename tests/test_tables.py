"""Tests for stored tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from strongroom import SchemaMismatchError, StrongroomError, TableStateError
from strongroom.plans.loads import append_new_keys
from strongroom.sources.files import Folder
from strongroom.sources.scratch import Checkpoint, new_scratch_folder, scratch_scope
from strongroom.sources.tables import PARTITION_COLUMN
from tests.support import to_multiset

ROW_SCHEMA = "id int, open boolean"


@pytest.fixture
def reopen(warehouse, frame):
    """Seed a table with one row and return a function that reopens it, as another process would."""
    warehouse.save("vault", "things", frame(ROW_SCHEMA, (1, True)))
    return lambda: warehouse.table("vault", "things")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_empty_table_can_be_created_only_once(warehouse, frame):
    table = warehouse.table("vault", "things")
    with pytest.raises(TableStateError):
        table.read()
    table.create(frame(ROW_SCHEMA).schema)
    assert (table.read().dtypes, table.read().count()) == (frame(ROW_SCHEMA).dtypes, 0)
    with pytest.raises(TableStateError):
        table.create(frame(ROW_SCHEMA).schema)


def test_replace_accepts_rows_derived_from_same_table(reopen):
    reopen().replace(reopen().read().withColumn("id", col("id") + 1))
    assert ids(reopen().read()) == [2]


def test_append_is_idempotent_per_load_id(reopen, frame):
    assert reopen().append(
        frame(ROW_SCHEMA, (2, True)), "night", lambda: {"inserted": 1}
    ) == {"inserted": 1}
    reopen().append(frame(ROW_SCHEMA, (3, True)), "morning")
    assert reopen().append(frame(ROW_SCHEMA, (2, True)), "night") == {"inserted": 1}
    assert ids(reopen().read()) == [1, 2, 3]
    assert ids(reopen().written_by("night")) == [2]
    assert ids(reopen().added_since(1)) == [2, 3]


def test_load_id_is_retained_after_many_later_loads(reopen, frame):
    table = reopen()
    table.append(frame(ROW_SCHEMA, (2, True)), "first", lambda: {"inserted": 1})
    for i in range(1001):
        table.replace_parts([], None, f"later {i}")
    assert reopen().append(frame(ROW_SCHEMA, (2, True)), "first") == {"inserted": 1}
    assert ids(reopen().read()) == [1, 2]


def test_later_commit_does_not_mark_failed_load_as_committed(
    reopen, frame, monkeypatch
):
    original_create_text = Folder.create_text

    def fail_on_commit(folder, name, text):
        if name.endswith(".json"):
            raise ConnectionError
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "create_text", fail_on_commit)
        reopen().append(frame(ROW_SCHEMA, (2, True)), "night")
    reopen().append(frame(ROW_SCHEMA, (3, True)), "morning")
    assert reopen().receipt("night") is None


def test_only_specified_partitions_are_replaced(reopen, frame):
    reopen().partitioned_by(["id"]).append(
        frame(ROW_SCHEMA, (1, False), (12, True), (None, True))
    )
    partition_by_open = {
        row.open: row[PARTITION_COLUMN]
        for row in reopen().read_where("id", 1).collect()
    }
    assert len(partition_by_open) == 2 and not any(
        "=12/" in file for file in reopen().read_where("id", 1).inputFiles()
    )

    reopen().replace_parts([partition_by_open[False]], frame(ROW_SCHEMA, (5, False)))
    assert to_multiset(reopen().read()) == to_multiset(
        [(1, True), (12, True), (None, True), (5, False)]
    )
    assert to_multiset(
        reopen().folder.spark.read.parquet(*reopen().purge())
    ) == to_multiset([(1, False)])


def test_task_failure_leaves_table_unchanged(spark, reopen):
    failing_column = (
        when(col("id") == 99, raise_error("made-up failure"))
        .otherwise(True)
        .alias("open")
    )
    with pytest.raises(Exception, match="made-up failure"):
        reopen().replace(spark.range(100).select(col("id").cast("int"), failing_column))
    assert ids(reopen().read()) == [1]


def test_retried_tasks_write_and_count_each_row_once(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    keys_df = spark.range(0, 1000, numPartitions=2).withColumn("ai_src_system", lit(1))
    warehouse.save("vault", "hub", keys_df.where("id < 100"))
    counts = append_new_keys(
        warehouse.table("vault", "hub"),
        keys_df.mapInArrow(fail_on_first_attempt, keys_df.schema),
        "id",
        1,
    )
    assert counts.inserted == 900
    assert ids(warehouse.read("vault", "hub")) == list(range(1000))


def test_uncommitted_files_are_never_read(reopen, frame, monkeypatch):
    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "create_text", raise_connection_error)
        reopen().append(frame(ROW_SCHEMA, (2, True)), "night")
    assert ids(reopen().read()) == [1]

    reopen().append(frame(ROW_SCHEMA, (2, True)), "night")
    assert ids(reopen().read()) == [1, 2]
    assert len(reopen().purge()) == 1


def test_stale_writer_fails_after_concurrent_commit(reopen, frame):
    stale_table = reopen()
    snapshot_df = stale_table.read()
    reopen().append(frame(ROW_SCHEMA, (2, True)))
    with pytest.raises(TableStateError, match="another writer"):
        stale_table.replace(snapshot_df)
    assert ids(reopen().read()) == [1, 2]


@pytest.mark.parametrize("schema", ["id int", "id long, open boolean"])
def test_append_rejects_schema_mismatch(reopen, frame, schema):
    with pytest.raises(SchemaMismatchError):
        reopen().append(frame(schema))


def test_extra_columns_are_stored_and_read_only_on_request(reopen, frame):
    reopen().append(frame("why string, " + ROW_SCHEMA, ("because", 2, True)))
    assert reopen().read().columns == ["id", "open"]
    assert to_multiset(reopen().read(notes="why string")) == to_multiset(
        [(1, True, None), (2, True, "because")]
    )


def test_purge_removes_only_files_written_by_same_instance(reopen, frame):
    table = reopen()
    table.replace(frame(ROW_SCHEMA, (2, True)))
    table.replace(frame(ROW_SCHEMA, (3, True)))
    (orphaned_path,) = table.purge()
    assert ids(table.folder.spark.read.parquet(orphaned_path)) == [1]
    assert len(list(Path(table.folder.path).glob("rows-*"))) == 2
    assert ids(reopen().read()) == [3]


def test_redefine_replaces_rows_and_schema_atomically(reopen):
    with pytest.raises(Exception, match="made-up failure"):
        reopen().redefine(
            reopen()
            .read()
            .withColumn("why", raise_error("made-up failure").cast("string"))
        )
    assert to_multiset(reopen().read()) == to_multiset([(1, True)])
    reopen().redefine(reopen().read().withColumn("why", lit("because")))
    assert to_multiset(reopen().read()) == to_multiset([(1, True, "because")])


@pytest.mark.parametrize("name", ["..", "../../out", "", "a b*[c]%20", "ñ:🙂"])
def test_unsafe_names_resolve_inside_warehouse_root(warehouse, frame, name):
    assert ids(warehouse.save(name, name, frame(ROW_SCHEMA, (1, True)))) == [1]
    assert len(list(Path(warehouse.root.path).glob("*/*/_commits"))) == 1


def test_checkpoint_is_stored_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        checkpoint = Checkpoint(spark.range(5), total=F.sum("id"))
        file = Path(checkpoint.rows.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert checkpoint.measures == {"total": 10}
    assert not file.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={"spark.master": master}, sparkContext=context)
    with pytest.raises(StrongroomError, match="spark.checkpoint.dir"):
        new_scratch_folder(session, "anything")
