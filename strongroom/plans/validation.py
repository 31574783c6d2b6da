"""Validate load specifications against table schemas before anything is written."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from strongroom.control import CONTROL, ControlColumns
from strongroom.errors import SchemaMismatchError
from strongroom.operators.alignment import ColumnMatchMode, map_columns
from strongroom.plans.specs import LoadSpec, TableType
from strongroom.sources.catalog import Catalog
from strongroom.sources.warehouse import Sources

log = logging.getLogger(__name__)

# Validation error codes and messages, in the order they are checked.
VALIDATION_ERRORS = {
    "missing_field": "a field other than tgt_partition_id is empty",
    "unknown_type": f"table_type is none of {', '.join(rule.value for rule in TableType)}",
    "missing_system": "a hub or link has no tgt_partition_id",
    "unknown_table": "the source or the target does not exist or cannot be read",
    "unknown_key": "a hash key is no column of its table",
    "column_mismatch": "the columns of source and target do not pair up, or lack a control column",
    "unsupported_target": "a catalog satellite is no Parquet or ORC table of the session catalog",
    "repeated_target": "an earlier entry names the same target",
}


def get_spec_error(
    spec: LoadSpec,
    sources: Sources,
    targets: Sources,
    by: ColumnMatchMode = "name",
    control: ControlColumns = CONTROL,
) -> str | None:
    """Return the first ``VALIDATION_ERRORS`` code for a spec in isolation, or ``None``. Only schemas are read."""
    if not spec.is_complete:
        return "missing_field"
    if spec.rule is None:
        return "unknown_type"
    if not spec.rule.is_versioned and spec.tgt_partition_id is None:
        return "missing_system"

    try:
        source_cols = sources.columns(*spec.source)
        target_cols = targets.columns(*spec.target)
    except (PySparkException, Py4JJavaError) as error:
        log.warning("a table of entry %s cannot be read: %s", spec.spec_id, error)
        return "unknown_table"
    if source_cols is None or target_cols is None:
        return "unknown_table"
    if (
        spec.src_datastore_hashkey_nm not in source_cols
        or spec.tgt_datastore_hashkey_nm not in target_cols
    ):
        return "unknown_key"
    try:
        map_columns(
            source_cols,
            target_cols,
            spec.tgt_datastore_hashkey_nm,
            spec.src_datastore_hashkey_nm,
            by,
        )
    except SchemaMismatchError:
        return "column_mismatch"
    if not set(_get_required_columns(spec.rule, control)) <= set(target_cols):
        return "column_mismatch"
    is_catalog_satellite = spec.rule.is_versioned and isinstance(targets, Catalog)
    return (
        "unsupported_target"
        if is_catalog_satellite and not targets.table(*spec.target).is_switchable
        else None
    )


def find_spec_errors(
    specs: Iterable[LoadSpec],
    sources: Sources,
    targets: Sources,
    by: ColumnMatchMode = "name",
    control: ControlColumns = CONTROL,
) -> dict[LoadSpec, str | None]:
    """Map each spec to its error code, or ``None``. If several specs share a target, only the first can be valid."""
    errors_by_spec, seen_targets = {}, set()
    for spec in sorted(specs, key=lambda spec: spec.spec_id):
        target = (spec.tgt_dataset_nm, spec.tgt_datastore_nm)
        duplicate_error = "repeated_target" if target in seen_targets else None
        errors_by_spec[spec] = (
            get_spec_error(spec, sources, targets, by, control) or duplicate_error
        )
        seen_targets.add(target)
    return errors_by_spec


def _get_required_columns(table_type: TableType, control: ControlColumns) -> list[str]:
    if not table_type.is_versioned:
        return [control.system]
    if table_type is TableType.MULTI_ACTIVE_SATELLITE:
        return [control.checksum, control.flag, control.sub_sequence]
    return [control.checksum, control.flag]
