"""Test load spec files, flow failure handling and resuming interrupted runs."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from strongroom import Flow, FlowError, InvalidSpecError, ParquetFolders, RunJournal
from strongroom.plans.loads import LoadCounts, read_change_feed
from strongroom.plans.specs import LoadSpec, TableType, read_specs, write_specs
from strongroom.sources.files import Folder
from strongroom.sources.warehouse import StackedTables
from tests.support import to_multiset

ROW_SCHEMA = "kh string, ai_src_system int, ah_checksum string, ai_current_flag int"
HEADER = (
    "project,src_dataset_nm,src_datastore_nm,src_datastore_hashkey_nm,"
    "tgt_dataset_nm,tgt_datastore_nm,tgt_datastore_hashkey_nm"
)


@pytest.fixture
def spec_files(tmp_path):
    (tmp_path / "keys.conf").write_text(
        f"{HEADER},tgt_partition_id,table_type\np,in,hub,kh,vault,hub,kh,1,hub\np,in,link,kh,vault,link,kh,1,LNK"
    )
    (tmp_path / "versions.conf").write_text(
        f"{HEADER},table_type\r\np,in,sat,kh,vault,sat,kh,sat\r\n"
    )
    return [str(tmp_path / "keys.conf"), str(tmp_path / "versions.conf")]


@pytest.fixture
def batch(frame, warehouse):
    """Seed each target with one key, then stage an update to it and a null key that every reload would reinsert."""
    table_names = ["hub", "link", "sat"]
    warehouse.save_all(
        "vault", dict.fromkeys(table_names, frame(ROW_SCHEMA, ("a", 1, "x", 1)))
    )
    staged_df = frame(
        f"name string, {ROW_SCHEMA}",
        *[(name, key, 1, "y", 1) for name in table_names for key in ("a", None)],
    )
    return warehouse.save("staging", "batch", staged_df)


def sources(batch) -> StackedTables:
    return StackedTables({"in": batch}, "name")


def get_row_counts(warehouse) -> list[int]:
    return [warehouse.read("vault", name).count() for name in ("hub", "link", "sat")]


def test_reads_specs_by_header_with_optional_partition_id(spark, spec_files):
    specs = read_specs(spark, spec_files)
    assert [
        (spec.spec_id, spec.flow, spec.rule, spec.tgt_partition_id) for spec in specs
    ] == [
        (1, "keys", TableType.HUB, 1),
        (2, "keys", TableType.LINK, 1),
        (3, "versions", TableType.SATELLITE, None),
    ]


def test_spec_file_round_trips_special_characters(spark, tmp_path):
    specs = [
        LoadSpec(
            spec_id=7,
            flow="f",
            project="",
            src_dataset_nm=' a,"b"\n\\ ',
            table_type="ñ",
        )
    ]
    path = write_specs(specs, Folder(spark, str(tmp_path)), "specs.csv")
    assert "tgt_partition_id" not in (tmp_path / "specs.csv").read_text()
    assert read_specs(spark, [path]) == specs
    with pytest.raises(InvalidSpecError, match="twice"):
        read_specs(spark, [path, path])


def test_run_reports_load_counts_and_writes_change_feed(
    spark, warehouse, batch, spec_files
):
    journal = RunJournal(warehouse.root, "night")
    report = Flow(spark, sources(batch), warehouse, journal).run(spec_files).check()
    assert [result.counts for result in report.results] == [
        LoadCounts(1),
        LoadCounts(1),
        LoadCounts(2, 1),
    ]
    changes_df = read_change_feed(
        warehouse.table("vault", "sat"), journal.load_id(report.attempted[-1])
    )
    assert to_multiset(changes_df.select("kh", "ah_checksum", "action")) == to_multiset(
        [
            ("a", "x", "close_changed"),
            ("a", "y", "insert_changed"),
            (None, "y", "insert_new"),
        ]
    )


def test_failures_are_isolated_and_only_failed_loads_are_retried(
    spark, warehouse, batch, spec_files
):
    journal = RunJournal(warehouse.root, "night")
    is_hub = col("name") == "hub"
    failing_df = batch.withColumn(
        "kh", when(is_hub, raise_error("made-up outage")).otherwise(col("kh"))
    )

    report = Flow(
        spark,
        sources(failing_df.union(batch.where("name = 'sat'"))),
        warehouse,
        journal,
    ).run(spec_files)
    assert [result.outcome for result in report.results] == [
        "failed",
        "loaded",
        "refused",
    ]
    assert get_row_counts(warehouse) == [1, 2, 1]
    with pytest.raises(FlowError, match=r"(?s)2 of 3 loads.*hub: failed.*sat: refused"):
        report.check()

    report = Flow(spark, sources(batch), warehouse, journal).run(spec_files)
    assert [result.outcome for result in report.results] == [
        "loaded",
        "loaded",
        "loaded",
    ]
    assert get_row_counts(warehouse) == [2, 2, 3]


@pytest.mark.parametrize("last_written", [1, 2, 3])
def test_run_resumes_after_interrupt_between_write_and_journal_entry(
    spark, warehouse, batch, spec_files, last_written
):
    class InterruptingJournal(RunJournal):
        def record(self, result, load_id):
            if result.spec.spec_id >= last_written:
                raise KeyboardInterrupt
            super().record(result, load_id)

    interrupted_flow = Flow(
        spark,
        sources(batch),
        warehouse,
        InterruptingJournal(warehouse.root, "night"),
        parallel_loads=1,
    )
    with pytest.raises(KeyboardInterrupt):
        interrupted_flow.run(spec_files)

    report = Flow(
        spark, sources(batch), warehouse, RunJournal(warehouse.root, "night")
    ).run(spec_files)
    assert [result.counts.modified for result in report.results] == [1, 1, 3]
    assert get_row_counts(warehouse) == [2, 2, 3]


def test_loads_are_idempotent_per_run_id_across_partial_and_reordered_runs(
    spark, warehouse, batch, spec_files
):
    for files in (spec_files[:1], spec_files[1:], spec_files[::-1]):
        Flow(
            spark, sources(batch), warehouse, RunJournal(warehouse.root, "monday")
        ).run(files).check()
    assert get_row_counts(warehouse) == [2, 2, 3]
    Flow(spark, sources(batch), warehouse, RunJournal(warehouse.root, "tuesday")).run(
        spec_files
    )
    assert get_row_counts(warehouse) == [3, 3, 4]


def test_unreadable_sources_do_not_block_other_loads(
    spark, warehouse, batch, spec_files, tmp_path
):
    sources(batch).read("in", "sat").write.parquet(str(tmp_path / "in" / "sat"))
    for name in ("hub", "link"):
        (tmp_path / "in" / name).mkdir()
    (tmp_path / "in" / "link" / "part.parquet").write_text(
        "deliberately corrupt, made up for this test"
    )

    report = Flow(spark, ParquetFolders(spark, str(tmp_path)), warehouse).run(
        spec_files
    )
    assert [result.detail or result.outcome for result in report.results] == [
        "unknown_table"
    ] * 2 + ["loaded"]


@pytest.mark.parametrize("content", [None, "", HEADER.replace(",", ";")])
def test_rejects_missing_empty_or_malformed_spec_file(spark, tmp_path, content):
    if content is not None:
        (tmp_path / "specs.csv").write_text(content)
    with pytest.raises(InvalidSpecError):
        read_specs(spark, [str(tmp_path / "specs.csv")])
