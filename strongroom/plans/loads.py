"""Load a single target table."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, when

from strongroom.control import CONTROL, ControlColumns
from strongroom.errors import AmbiguousBatchError, InvalidSpecError, SchemaMismatchError
from strongroom.operators import satellites
from strongroom.operators.alignment import ColumnMatchMode
from strongroom.operators.registers import get_register_inserts
from strongroom.operators.rows import union_all
from strongroom.operators.satellites import SatelliteRule
from strongroom.plans.specs import LoadSpec, TableType
from strongroom.plans.validation import VALIDATION_ERRORS, get_spec_error
from strongroom.sources.catalog import Catalog
from strongroom.sources.scratch import Checkpoint, scratch_scope
from strongroom.sources.tables import PARTITION_COLUMN, StoredTable
from strongroom.sources.warehouse import Sources, Targets, TargetTable, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load. A changed satellite key counts twice, once as closed and once as inserted."""

    inserted: int = 0
    closed: int = 0

    @property
    def modified(self) -> int:
        return self.inserted + self.closed

    def __str__(self) -> str:
        return f"{self.modified} rows modified ({self.inserted} inserted, {self.closed} closed)"


def load_table(
    spark: SparkSession,
    *,
    project_id: str | None = None,
    src_dataset_nm: str,
    src_datastore_nm: str,
    src_datastore_hashkey_nm: str,
    tgt_dataset_nm: str,
    tgt_datastore_nm: str,
    tgt_datastore_hashkey_nm: str,
    tgt_partition_id: int | str | None = None,
    table_type: str,
    sources: Sources | None = None,
    targets: Targets | None = None,
    by: ColumnMatchMode = "name",
    control: ControlColumns = CONTROL,
) -> LoadCounts:
    """Load a single table by name, for example from a scheduler task.

    Names are resolved in the Spark catalog ``project_id`` unless custom ``sources`` or ``targets`` are passed.
    If ``InvalidSpecError`` or ``AmbiguousBatchError`` is raised, the target is left unchanged.
    """
    spec = LoadSpec(
        project=project_id or spark.catalog.currentCatalog(),
        src_dataset_nm=src_dataset_nm,
        src_datastore_nm=src_datastore_nm,
        src_datastore_hashkey_nm=src_datastore_hashkey_nm,
        tgt_dataset_nm=tgt_dataset_nm,
        tgt_datastore_nm=tgt_datastore_nm,
        tgt_datastore_hashkey_nm=tgt_datastore_hashkey_nm,
        tgt_partition_id=None if tgt_partition_id is None else int(tgt_partition_id),
        table_type=table_type,
    )
    sources = sources or Catalog(spark)
    targets = targets or Catalog(spark)
    if error_code := get_spec_error(spec, sources, targets, by, control):
        raise InvalidSpecError(
            f"cannot load {tgt_datastore_nm}: {VALIDATION_ERRORS[error_code]}"
        )
    return run_load_spec(spec, sources, targets, by, control)


def create_missing_targets(
    specs: Iterable[LoadSpec], sources: Sources, warehouse: Warehouse
) -> None:
    """Prepare for an initial load by creating each missing target as an empty table with its source's schema."""
    for spec in specs:
        if (
            not spec.is_complete
            or spec.rule is None
            or warehouse.columns(*spec.target) is not None
        ):
            continue
        if spec.src_datastore_hashkey_nm in (sources.columns(*spec.source) or []):
            source = sources.read(*spec.source)
            if spec.tgt_datastore_hashkey_nm not in source.columns:
                source = source.withColumnRenamed(
                    spec.src_datastore_hashkey_nm, spec.tgt_datastore_hashkey_nm
                )
            warehouse.table(*spec.target).create(source.schema)


def run_load_spec(
    spec: LoadSpec,
    sources: Sources,
    targets: Targets,
    by: ColumnMatchMode = "name",
    control: ControlColumns = CONTROL,
    load_id: str | None = None,
    own_system_only: bool = False,
) -> LoadCounts:
    """Execute a valid spec using the load rule for its table type.

    With ``own_system_only``, hub and link loads filter the source to the system given by ``tgt_partition_id``.
    """
    target = targets.table(*spec.target)
    source = sources.read(*spec.source)
    key = spec.tgt_datastore_hashkey_nm
    options = {
        "source_key": spec.src_datastore_hashkey_nm,
        "by": by,
        "control": control,
    }
    if spec.rule.is_versioned:
        multi_active = spec.rule is TableType.MULTI_ACTIVE_SATELLITE
        snapshot = spec.rule is TableType.LINK_SATELLITE
        counts = merge_satellite(
            target,
            source,
            SatelliteRule(key, multi_active, snapshot, **options),
            load_id,
        )
    else:
        if own_system_only:
            source = source.where(col(control.system) == spec.tgt_partition_id)
        counts = append_new_keys(
            target, source, key, spec.tgt_partition_id, load_id=load_id, **options
        )
    log.info("%s: %s", spec.tgt_datastore_nm, counts)
    return counts


def append_new_keys(
    target: TargetTable,
    source: DataFrame,
    key: str,
    system: int,
    *,
    load_id: str | None = None,
    **options,
) -> LoadCounts:
    """Append new keys to a hub or link table. ``options`` are forwarded to ``get_register_inserts``."""
    metrics = Observation()
    control = options.get("control", CONTROL)
    existing_df = (
        target.partitioned_by(control.register_partitioning)
        .read_where(control.system, system)
        .drop(PARTITION_COLUMN)
    )
    inserts_df = get_register_inserts(existing_df, source, key, system, **options)
    return LoadCounts(
        **target.append(
            inserts_df.observe(metrics, count("*").alias("inserted")),
            load_id,
            lambda: metrics.get,
        )
    )


def merge_satellite(
    target: TargetTable,
    source: DataFrame,
    rule: SatelliteRule,
    load_id: str | None = None,
    **on_close: Column,
) -> LoadCounts:
    """Incrementally merge a source into a satellite table. The cost scales with the amount of changed data.

    Keys and checksums are compared first. An ambiguous or no-op batch writes no data files, and an insert-only
    batch rewrites none. Otherwise, the partitions containing rows to close are rewritten and committed
    atomically with the inserted rows. The source is read twice, so it must be deterministic.
    ``on_close`` specifies additional column values to set on closed rows.
    """
    if (counts := target.receipt(load_id)) is not None:
        return LoadCounts(**counts)
    schema = target.schema
    action = col(satellites.ACTION_COLUMN)
    if reserved_cols := {satellites.ACTION_COLUMN, PARTITION_COLUMN}.intersection(
        schema.names
    ):
        raise SchemaMismatchError(
            f"the column names {sorted(reserved_cols)} are reserved"
        )
    current_df = target.partitioned_by(rule.control.satellite_partitioning).read_where(
        rule.control.flag, 1
    )
    with scratch_scope():
        changes = Checkpoint(
            rule.decisions(
                current_df, rule.staged_keys(schema, source), carried=PARTITION_COLUMN
            ),
            inserted=count_if(action.isin(*satellites.INSERTS)),
            closed=count_if(action.isin(*satellites.CLOSES)),
            contested=count_if(action == satellites.AMBIGUOUS),
            parts=collect_set(PARTITION_COLUMN),
        )
        counts, dfs = dict(changes.measures), []
        if ambiguous_count := counts.pop("contested"):
            raise AmbiguousBatchError(
                f"repeated keys in the batch would change {ambiguous_count} current rows"
            )
        if partitions := counts.pop("parts"):
            updated_df = rule.with_closes(
                target.read_parts(partitions), changes.rows, counts["closed"]
            )
            is_closed = action.isin(*satellites.CLOSES)
            close_updates = {
                name: when(is_closed, value).otherwise(col(name))
                for name, value in on_close.items()
            }
            dfs.append(updated_df.withColumns(close_updates))
        if counts["inserted"]:
            dfs.append(rule.inserts(schema, source, changes.rows, counts["inserted"]))
        return LoadCounts(
            **target.replace_parts(
                partitions, union_all(dfs) if dfs else None, load_id, lambda: counts
            )
        )


def read_change_feed(satellite: StoredTable, load_id: str) -> DataFrame:
    """Return the rows that a satellite load inserted or closed, each with its ``action``.

    Rows are read from the files that the load committed, so the feed is always consistent with the table.
    """
    written_df = satellite.written_by(
        load_id, notes=f"{satellites.ACTION_COLUMN} string"
    )
    return written_df.where(
        col(satellites.ACTION_COLUMN).isNotNull()
    ).withColumnRenamed(satellites.ACTION_COLUMN, "action")
