"""Multi-table loads driven by spec files.

The wallet's load specs are stored in the ``load_specs`` table. Each job exports them to one CSV file
per flow, creates a separate warehouse table for each target, and passes the files to a ``Flow``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from strongroom.control import CONTROL
from strongroom.functions.columns import alias_columns
from strongroom.jobs.wallet import (
    HASH_KEY,
    STORED_AT,
    UNUSED_COLUMNS,
    Wallet,
    get_datastore_columns,
)
from strongroom.operators.rows import union_all
from strongroom.plans.flow import Flow, FlowReport, RunJournal, SpecFilter
from strongroom.plans.specs import LoadSpec, write_specs
from strongroom.session import run_in_parallel
from strongroom.sources.files import ManagedFolder, escape_path_name
from strongroom.sources.literals import create_literal_df

_STAGED = ("staged_hubs", "staged_links", "staged_sats")
_VAULT = ("vault_hubs", "vault_links", "vault_sats")
# These outcomes are reported without raising. Any other failure is raised once all loads have been attempted.
_REPORTED = ("invalid", "refused")


class WalletFlows:
    """Manages the wallet's spec files, staged sources and target tables."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.wallet = wallet = Wallet(spark, data_dir, out_dir)
        self.specs = [
            LoadSpec(**row.asDict()) for row in wallet.table("load_specs").collect()
        ]
        unused_columns = _get_unused_payload_columns(self.specs)
        self.staged, self.vault = run_in_parallel(
            spark, lambda layer: wallet.stacks(layer, unused_columns), [_STAGED, _VAULT]
        )
        self.warehouse = wallet.warehouse

    @cached_property
    def files(self) -> dict[str, str]:
        """Spec file paths by flow name. The files are written on first access."""
        folder = ManagedFolder(self.warehouse.root, "_specs")
        return {
            flow: write_specs(
                [spec for spec in self.specs if spec.flow == flow],
                folder,
                f"flow-{escape_path_name(flow)}.csv",
            )
            for flow in sorted({spec.flow for spec in self.specs})
        }

    def targets_in(
        self, dataset: str, only: SpecFilter = lambda spec: True
    ) -> list[str]:
        """Return the target table names in ``dataset`` for specs that match the ``only`` filter."""
        specs = [
            spec for spec in self.specs if spec.tgt_dataset_nm == dataset and only(spec)
        ]
        return sorted({spec.tgt_datastore_nm for spec in specs} - {None})

    def store_targets(self, only: SpecFilter = lambda spec: True) -> None:
        """Copy any missing target tables from the vault into the warehouse."""

        def store_dataset_targets(dataset: str) -> None:
            self.wallet.stored_tables(
                dataset, self.targets_in(dataset, only), self.vault
            )

        run_in_parallel(self.spark, store_dataset_targets, _VAULT)

    def run(
        self, journal: RunJournal | None = None, only: SpecFilter = lambda spec: True
    ) -> FlowReport:
        """Run the loads and save the run report."""
        flow = Flow(self.spark, self.staged, self.warehouse, journal)
        return self.wallet.record(flow.run(list(self.files.values()), only)).check(
            tolerate=_REPORTED
        )

    def summary(self, report: FlowReport) -> DataFrame:
        """Return the report as a DataFrame, with target table row and key counts for each valid spec."""
        if not report.attempted:
            targets_df = create_literal_df(
                self.spark, [], f"spec_id long, {HASH_KEY} string, is_current boolean"
            )
        else:
            targets_df = union_all(map(self._keys_and_flags, report.attempted))
        metrics = {
            "rows_after": count("*"),
            "distinct_keys": count_distinct(HASH_KEY),
            "null_key_rows": count_if(col(HASH_KEY).isNull()),
            "current_after": count_if("is_current"),
        }
        targets_df = targets_df.groupBy("spec_id").agg(*alias_columns(metrics))
        is_valid = col("outcome") != "invalid"
        is_satellite = col("spec_id").isin(
            [spec.spec_id for spec in report.attempted if spec.rule.is_versioned]
        )
        return (
            report.to_frame(self.spark)
            .join(targets_df, "spec_id", "left")
            .withColumns({name: when(is_valid, zeroifnull(name)) for name in metrics})
            .withColumn("current_after", when(is_satellite, col("current_after")))
        )

    def _keys_and_flags(self, spec: LoadSpec) -> DataFrame:
        is_current = CONTROL.is_current if spec.rule.is_versioned else lit(False)
        spec_id = lit(spec.spec_id).cast("long")
        return self.warehouse.read(*spec.target).select(
            spec_id.alias("spec_id"), HASH_KEY, is_current.alias("is_current")
        )


def load_spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each load spec against the table schemas and report its first error, if any."""
    flows = WalletFlows(spark, data_dir)
    errors = Flow(spark, flows.staged, flows.vault).validate(list(flows.files.values()))
    records = [vars(spec) | {"problem": error} for spec, error in errors.items()]
    return create_literal_df(
        spark,
        records,
        "spec_id long, flow string, tgt_datastore_nm string, problem string",
    )


def hub_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every hub in the hub flow's spec file and return the rows of those hubs after the load."""
    return _run_one_flow(
        WalletFlows(spark, data_dir, out_dir),
        "hub",
        "vault_hubs",
        get_datastore_columns("hub_account"),
    )


def link_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every link in the link flow's spec file and return the rows of those links after the load."""
    return _run_one_flow(
        WalletFlows(spark, data_dir, out_dir),
        "lnk",
        "vault_links",
        get_datastore_columns("lnk_payment"),
    )


def satellite_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new versions into every satellite in the satellite flow's spec file and return their control columns."""
    columns = ["record_id", HASH_KEY, "ah_checksum", "ai_current_flag", "load_ts"]
    return _run_one_flow(
        WalletFlows(spark, data_dir, out_dir), "sat", "vault_sats", columns
    )


def hub_only_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every spec in the hub flow as a hub load, regardless of its declared type, and report each result."""
    flows = WalletFlows(spark, data_dir, out_dir)
    get_spec_error = partial(_get_hub_spec_error, flows)
    flows.store_targets(lambda spec: spec.flow == "hub" and not get_spec_error(spec))
    hub_files = [path for flow, path in flows.files.items() if flow == "hub"]
    report = flows.wallet.record(
        Flow(spark, flows.staged, flows.warehouse).run_as_hubs(
            hub_files, get_spec_error
        )
    )
    report.check(_REPORTED)

    later_loads_window = (
        Window.partitionBy("tgt_datastore_nm")
        .orderBy("spec_id")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    rows_after_load = col("rows_after") - zeroifnull(
        F.sum("modified").over(later_loads_window)
    )
    return flows.summary(report).select(
        "spec_id",
        "tgt_datastore_nm",
        "outcome",
        "modified",
        rows_after_load.alias("rows_after"),
    )


def vault_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the whole vault from all spec files and report the result of each load.

    Calling this again with the same ``out_dir`` and ``run_id`` resumes an interrupted run.
    """
    flows = WalletFlows(spark, data_dir, out_dir)
    flows.store_targets()
    journal = RunJournal(flows.warehouse.root, run_id or uuid4().hex)
    return flows.summary(flows.run(journal)).drop("distinct_keys", "null_key_rows")


def vault_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create an empty vault, run the initial load with the regular load logic, and report counts per table."""
    flows = WalletFlows(spark, data_dir, out_dir)
    targets = [
        (dataset, name) for dataset in _VAULT for name in flows.targets_in(dataset)
    ]
    run_in_parallel(
        spark,
        lambda target: flows.warehouse.table(*target).create(
            flows.vault.schema(*target)
        ),
        targets,
    )
    return (
        flows.summary(flows.run())
        .where(col("outcome") != "invalid")
        .select(
            "spec_id",
            "tgt_datastore_nm",
            "rows_after",
            "distinct_keys",
            "null_key_rows",
            "current_after",
        )
    )


def vault_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the same batch twice and report the second run, showing which loads are not idempotent."""
    flows = WalletFlows(spark, data_dir, out_dir)
    flows.store_targets()
    flows.run()
    return (
        flows.summary(flows.run())
        .where(col("outcome") != "invalid")
        .select(
            "spec_id",
            "tgt_datastore_nm",
            "outcome",
            "inserted",
            "closed",
            "modified",
            "rows_after",
        )
    )


def source_system_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every hub and link once per source system, each load touching only its own system's files.

    Returns the figures of each entry and system. Staged rows without a system are counted but not loaded.
    """
    flows = WalletFlows(spark, data_dir, out_dir)
    system_column = CONTROL.system
    flows.store_targets(
        lambda spec: spec.rule is not None and not spec.rule.is_versioned
    )
    flow = Flow(spark, flows.staged, flows.warehouse)
    spec_files = list(flows.files.values())
    specs = [
        spec
        for spec, error in flow.validate(spec_files).items()
        if not (error or spec.rule.is_versioned)
    ]
    flows.wallet.record(flow.run_per_system(spec_files)).check()

    def union_source_and_target(spec: LoadSpec) -> DataFrame:
        source_df = flows.staged.read(*spec.source).select(
            system_column, lit(True).alias("is_staged")
        )
        is_new = col(STORED_AT).eqNullSafe(flows.wallet.started)
        target_df = flows.warehouse.read(*spec.target).select(
            system_column,
            col(spec.tgt_datastore_hashkey_nm).cast("string").alias("key"),
            is_new.alias("is_new"),
        )
        spec_columns = {
            "spec_id": lit(spec.spec_id),
            "tgt_datastore_nm": lit(spec.tgt_datastore_nm),
        }
        return union_all([source_df, target_df]).withColumns(spec_columns)

    schema = f"spec_id long, tgt_datastore_nm string, {system_column} int, is_staged boolean, key string, is_new boolean"
    combined_df = union_all(
        [create_literal_df(spark, [], schema), *map(union_source_and_target, specs)]
    )
    return combined_df.groupBy("spec_id", "tgt_datastore_nm", system_column).agg(
        count("is_staged").alias("staged"),
        count_if("is_new").alias("inserted"),
        count("is_new").alias("rows_after"),
        count_distinct("key").alias("distinct_keys"),
    )


def _run_one_flow(
    flows: WalletFlows, flow: str, dataset: str, columns: Sequence[str]
) -> DataFrame:
    def matches_flow_and_dataset(spec: LoadSpec) -> bool:
        return spec.flow == flow and spec.tgt_dataset_nm == dataset

    flows.store_targets(matches_flow_and_dataset)
    target_dfs = [
        flows.warehouse.read(*spec.target).select(
            lit(spec.tgt_datastore_nm).alias("datastore"), *columns
        )
        for spec in flows.run(only=matches_flow_and_dataset).attempted
    ]
    return union_all(
        target_dfs
        or [flows.vault.datasets[dataset].select("datastore", *columns).where("false")]
    )


def _get_unused_payload_columns(specs: Sequence[LoadSpec]) -> dict[str, set[str]]:
    """Map each satellite to its unused payload columns. Source/target pairs with different names keep all columns."""
    source_target_pairs = [
        {spec.src_datastore_nm, spec.tgt_datastore_nm} for spec in specs
    ]
    cross_mapped_tables = {
        name for pair in source_target_pairs if len(pair - {None}) == 2 for name in pair
    }
    key_columns = {
        key
        for spec in specs
        for key in (spec.src_datastore_hashkey_nm, spec.tgt_datastore_hashkey_nm)
    }
    return {
        name: UNUSED_COLUMNS[name] - key_columns
        for name in UNUSED_COLUMNS.keys() - cross_mapped_tables
    }


def _get_hub_spec_error(flows: WalletFlows, spec: LoadSpec) -> str | None:
    if None in (spec.src_datastore_nm, spec.tgt_datastore_nm):
        return "missing_field"
    if spec.tgt_partition_id is None:
        return "missing_system"
    if (spec.src_dataset_nm, spec.tgt_dataset_nm) != ("staged_hubs", "vault_hubs"):
        return "unknown_table"
    source_type = dict(flows.staged.read(*spec.source).dtypes).get(
        spec.src_datastore_hashkey_nm
    )
    target_type = dict(flows.vault.read(*spec.target).dtypes).get(
        spec.tgt_datastore_hashkey_nm
    )
    return None if source_type and source_type == target_type else "unknown_key"
