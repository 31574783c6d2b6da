"""Test the command-line interface."""

from datetime import datetime

import pytest

from strongroom.cli import jobs, main
from strongroom.jobs.wallet import Wallet

HEADER = (
    "project,src_dataset_nm,src_datastore_nm,src_datastore_hashkey_nm,"
    "tgt_dataset_nm,tgt_datastore_nm,tgt_datastore_hashkey_nm,tgt_partition_id,table_type\n"
)


@pytest.fixture
def arguments(frame, warehouse, tmp_path) -> list[str]:
    frame("id string, an_src_system int", ("a", 1), (None, 1)).write.parquet(
        str(tmp_path / "staging/in/shops")
    )
    (tmp_path / "hubs.csv").write_text(
        HEADER + "p,in,shops,id,vault,hub_shop,kh_shop,1,hub\n"
    )
    path_args = [
        "--staging",
        str(tmp_path / "staging"),
        "--warehouse",
        warehouse.root.path,
    ]
    return [str(tmp_path / "hubs.csv"), *path_args, "--system-column", "an_src_system"]


def test_validate_then_load_then_resume(arguments, warehouse, capsys):
    assert main(["validate", *arguments]) == 1
    assert "hub_shop: unknown_table" in capsys.readouterr().out
    assert main(["load", *arguments]) == 1

    for _ in range(2):
        assert main(["load", *arguments, "--create-targets", "--run-id", "night"]) == 0
        assert "hub_shop: loaded, 2 rows modified" in capsys.readouterr().out
    assert main(["validate", *arguments]) == 0
    hub_df = warehouse.read("vault", "hub_shop")
    assert (hub_df.columns, hub_df.count()) == (["kh_shop", "an_src_system"], 2)


@pytest.mark.parametrize("option", [["--run-id", "night"], ["--create-targets"]])
def test_reports_error_when_option_requires_warehouse(option, caplog):
    assert main(["load", "specs.csv", *option]) == 1
    assert "--warehouse" in caplog.text


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )


@pytest.mark.parametrize("name", ["load_metrics", "status_tracking_satellite"])
def test_job_command_writes_result_table(dirty_dir, warehouse, name):
    assert main(["job", name, "--data", dirty_dir, "--out", warehouse.root.path]) == 0
    assert not warehouse.read("results", name).isEmpty()


def test_job_command_validates_and_applies_parameters(dirty_dir, warehouse):
    command = [
        "job",
        "satellites_as_of",
        "--data",
        dirty_dir,
        "--out",
        warehouse.root.path,
        "--set",
    ]
    assert (
        main([*command, "whenn=2025-01-06"]) == main([*command, "when=yesterday"]) == 1
    )
    assert main([*command, "when=2025-01-06"]) == 0
    assert max(
        row.load_ts for row in warehouse.read("results", "satellites_as_of").collect()
    ) == datetime(2025, 1, 6)


def test_stream_command_processes_new_files_on_each_run(
    spark, dirty_dir, warehouse, tmp_path
):
    landed_df = Wallet(spark, dirty_dir).table("landed_transactions")
    inbox_dir = tmp_path / "inbox"
    for count in (10, 25):
        landed_df.where(f"record_id < {count}").write.parquet(
            str(inbox_dir / str(count))
        )
        assert (
            main(
                [
                    "stream",
                    "arrivals",
                    "--data",
                    "none",
                    "--inbox",
                    str(inbox_dir),
                    "--out",
                    warehouse.root.path,
                ]
            )
            == 0
        )
        assert (
            sum(row.records for row in warehouse.read("live", "arrivals").collect())
            == count
        )
