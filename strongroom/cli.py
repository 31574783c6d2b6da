"""Command-line interface. See ``python -m strongroom --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.control import ControlColumns
from strongroom.errors import StrongroomError
from strongroom.jobs import (
    audits,
    backfills,
    cycles,
    estimates,
    flows,
    identity,
    live,
    loading,
    maintenance,
    marts,
    previews,
    profiling,
    staging,
    streams,
)
from strongroom.jobs.wallet import SCHEMAS, Wallet
from strongroom.plans.flow import Flow, RunJournal
from strongroom.plans.loads import create_missing_targets
from strongroom.plans.specs import read_specs
from strongroom.plans.validation import VALIDATION_ERRORS
from strongroom.session import PARALLEL_JOBS, build_session
from strongroom.sources.catalog import Catalog
from strongroom.sources.files import Folder
from strongroom.sources.warehouse import ParquetFolders, Warehouse
from strongroom.streaming.batches import read_inbox

_JOB_MODULES = (
    flows,
    loading,
    previews,
    staging,
    backfills,
    streams,
    maintenance,
    audits,
    profiling,
    estimates,
    marts,
    identity,
    cycles,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the wallet jobs (the public functions defined in the job modules), keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a load or check failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("strongroom").setLevel(logging.INFO)
    try:
        return args.command(args)
    except StrongroomError as error:
        logging.getLogger(__name__).error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "spec_files",
        nargs="+",
        metavar="SPEC_FILE",
        help="CSV file with one load per row",
    )
    common_parser.add_argument(
        "--staging",
        metavar="DIR",
        help="read sources from DIR/<dataset>/<table>, not the catalog",
    )
    common_parser.add_argument(
        "--warehouse",
        metavar="DIR",
        help="keep targets in DIR/<dataset>/<table>, not the catalog",
    )
    common_parser.add_argument(
        "--by",
        choices=["name", "position"],
        default="name",
        help="how columns are paired",
    )
    for column in fields(ControlColumns)[:4]:
        option = f"--{column.name.replace('_', '-')}-column"
        common_parser.add_argument(
            option,
            dest=column.name,
            default=column.default,
            metavar="NAME",
            help="(%(default)s)",
        )

    parser = argparse.ArgumentParser(
        prog="strongroom", description="Load, check and read a Data Vault with Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    validate = subparsers.add_parser(
        "validate",
        parents=[common_parser],
        help="check specification files; change nothing",
    )
    validate.set_defaults(command=_validate)

    load = subparsers.add_parser(
        "load", parents=[common_parser], help="run the loads in specification files"
    )
    load.add_argument(
        "--run-id",
        help="journal the run under this id; repeat the command to resume it",
    )
    load.add_argument(
        "--journal",
        metavar="DIR",
        help="where to keep the journal (default: the warehouse)",
    )
    load.add_argument(
        "--create-targets",
        action="store_true",
        help="create missing warehouse tables first",
    )
    load.add_argument(
        "--as-hubs", action="store_true", help="run every entry as a hub load"
    )
    load.add_argument(
        "--parallel",
        type=int,
        default=PARALLEL_JOBS,
        metavar="N",
        help="loads to run at a time",
    )
    load.set_defaults(command=_load)

    subparsers.add_parser("jobs", help="list the wallet's jobs").set_defaults(
        command=_list_jobs
    )

    job = subparsers.add_parser("job", help="run one of the wallet's jobs")
    job.add_argument("name", choices=list(jobs()), metavar="NAME")
    job.add_argument(
        "--data", required=True, metavar="DIR", help="folder with the wallet's tables"
    )
    job.add_argument(
        "--out",
        metavar="DIR",
        help="warehouse that jobs share; the result goes to results/NAME",
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter that `jobs` lists",
    )
    job.set_defaults(command=_run_job)

    stream = subparsers.add_parser(
        "stream", help="run one of the wallet's continuous loads"
    )
    stream.add_argument("name", choices=list(live.LOADS))
    stream.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="folder with the vault to start from",
    )
    stream.add_argument(
        "--inbox", required=True, metavar="DIR", help="folder in which the feed arrives"
    )
    stream.add_argument(
        "--out",
        required=True,
        metavar="DIR",
        help="warehouse for the tables and the progress",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '10 minutes'; else catch up and stop",
    )
    stream.set_defaults(command=_run_stream)
    return parser


def _build_flow(spark: SparkSession, args: argparse.Namespace, **options) -> Flow:
    sources = ParquetFolders(spark, args.staging) if args.staging else Catalog(spark)
    targets = Warehouse(spark, args.warehouse) if args.warehouse else Catalog(spark)
    control = ControlColumns(args.system, args.checksum, args.flag, args.sub_sequence)
    return Flow(spark, sources, targets, by=args.by, control=control, **options)


def _validate(args: argparse.Namespace) -> int:
    errors = _build_flow(build_session(), args).validate(args.spec_files)
    for spec, error in errors.items():
        print(
            f"{spec.spec_id} {spec.tgt_datastore_nm}:",
            f"{error}, {VALIDATION_ERRORS[error]}" if error else "valid",
        )
    return int(any(errors.values()))


def _load(args: argparse.Namespace) -> int:
    if args.run_id and not (args.journal or args.warehouse):
        raise StrongroomError("--run-id needs --journal or --warehouse")
    if args.parallel < 1:
        raise StrongroomError("--parallel must be at least 1")
    if args.create_targets and not args.warehouse:
        raise StrongroomError("--create-targets needs --warehouse")
    spark = build_session()
    journal = (
        RunJournal(Folder(spark, args.journal or args.warehouse), args.run_id)
        if args.run_id
        else None
    )
    flow = _build_flow(spark, args, journal=journal, parallel_loads=args.parallel)
    if args.create_targets:
        create_missing_targets(
            read_specs(spark, args.spec_files), flow.sources, flow.targets
        )

    report = (
        flow.run_as_hubs(args.spec_files) if args.as_hubs else flow.run(args.spec_files)
    )
    for result in report.results:
        print(result)
    report.check()
    return 0


def _list_jobs(args: argparse.Namespace) -> int:
    for name, job in jobs().items():
        parameters = [
            f"[{parameter}={default}]"
            for parameter, default in _get_job_parameters(job).items()
        ]
        print(f"{name:30}", inspect.getdoc(job).splitlines()[0], *parameters)
    return 0


def _run_job(args: argparse.Namespace) -> int:
    job = jobs()[args.name]
    parameters = dict(_parse_parameter(job, assignment) for assignment in args.set)
    if "out_dir" in inspect.signature(job).parameters:
        parameters["out_dir"] = args.out
    spark = build_session()
    result_df = job(spark, args.data, **parameters)
    if args.out:
        result_df = Warehouse(spark, args.out).save("results", args.name, result_df)
    result_df.show()
    return 0


def _run_stream(args: argparse.Namespace) -> int:
    spark, (feed, build_loader) = build_session(), live.LOADS[args.name]
    wallet = Wallet(spark, args.data, args.out)
    checkpoint_dir = wallet.warehouse.root / "_progress" / args.name
    writer = build_loader(wallet).writer(
        read_inbox(spark, args.inbox, SCHEMAS[feed]), checkpoint_dir.path
    )
    writer = (
        writer.trigger(processingTime=args.every)
        if args.every
        else writer.trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    return 0


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the job-specific parameters and their default values."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameters[name].default
        for name in parameters
        if name not in ("spark", "data_dir", "out_dir")
    }


def _parse_parameter(
    job: Callable[..., DataFrame], assignment: str
) -> tuple[str, object]:
    """Parse ``name=value``, converting the value to the type of the parameter's default."""
    name, _, raw_value = assignment.partition("=")
    defaults = _get_job_parameters(job)
    if name not in defaults:
        raise StrongroomError(
            f"{job.__name__} has the parameters {list(defaults)}, not {name}"
        )
    parse = {datetime: datetime.fromisoformat, int: int, float: float}.get(
        type(defaults[name]), str
    )
    try:
        return name, parse(raw_value)
    except ValueError as error:
        raise StrongroomError(
            f"{name} needs a value like {defaults[name]}, not {raw_value!r}"
        ) from error
