"""Strongroom: load, validate and query a Data Vault with PySpark."""

from strongroom.control import ControlColumns
from strongroom.errors import (
    AmbiguousBatchError,
    FlowError,
    InvalidSpecError,
    SchemaMismatchError,
    StrongroomError,
    TableStateError,
)
from strongroom.operators.alignment import align_columns
from strongroom.operators.registers import load_hub, load_link, load_same_as_link
from strongroom.operators.satellites import (
    load_link_satellite,
    load_multi_active_satellite,
    load_satellite,
)
from strongroom.plans.flow import Flow, RunJournal
from strongroom.plans.loads import load_table
from strongroom.sources.catalog import Catalog
from strongroom.sources.warehouse import ParquetFolders, Warehouse

__all__ = [
    "AmbiguousBatchError",
    "Catalog",
    "ControlColumns",
    "Flow",
    "FlowError",
    "InvalidSpecError",
    "ParquetFolders",
    "RunJournal",
    "SchemaMismatchError",
    "StrongroomError",
    "TableStateError",
    "Warehouse",
    "align_columns",
    "load_hub",
    "load_link",
    "load_link_satellite",
    "load_multi_active_satellite",
    "load_same_as_link",
    "load_satellite",
    "load_table",
]
