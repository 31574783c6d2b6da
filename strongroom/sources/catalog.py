"""Sources and targets backed by tables or views in a Spark catalog."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.types import StructType

from strongroom.errors import TableStateError
from strongroom.functions.columns import quoted
from strongroom.sources.files import (
    Folder,
    ManagedFolder,
    hashed_name,
    escape_path_name,
)
from strongroom.sources.tables import PARTITION_COLUMN, Audit, Counts

log = logging.getLogger(__name__)

# A partition spec as (column, value) pairs. An unpartitioned table has the single partition ().
_Partition = tuple[tuple[str, str], ...]


class Catalog:
    """Access to the session's catalogs, defaulting to the current one. Sources may be views."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(
        self, dataset: str, name: str, catalog: str | None = None
    ) -> CatalogTable:
        return CatalogTable(
            self.spark, catalog or self.spark.catalog.currentCatalog(), dataset, name
        )

    def columns(
        self, dataset: str, name: str, catalog: str | None = None
    ) -> list[str] | None:
        table = self.table(dataset, name, catalog)
        return (
            table.schema.names if self.spark.catalog.tableExists(table.name) else None
        )

    def read(self, dataset: str, name: str, catalog: str | None = None) -> DataFrame:
        return self.table(dataset, name, catalog).read()


class CatalogTable:
    """A catalog table used as a load target. Its name, format, partitioning and bucketing are preserved.

    Hubs and links are append-only. For satellites, partitions with closed or inserted rows are rewritten to a new
    folder and then swapped in with a single catalog operation. Other partitions are left untouched.
    An unpartitioned satellite is rewritten in full, so partition satellites that have a long history.
    """

    def __init__(self, spark: SparkSession, catalog: str, dataset: str, table: str):
        self.spark = spark
        self.name = ".".join(map(quoted, (catalog, dataset, table)))
        self._short_name = f"{quoted(dataset)}.{quoted(table)}"
        self._catalog = catalog
        self._dataset = dataset
        self._table = table

    @property
    def schema(self) -> StructType:
        return self.read().schema

    @cached_property
    def is_switchable(self) -> bool:
        """Whether this is a Parquet or ORC table of the session catalog, which keeps the places of its partitions."""
        if self._catalog != "spark_catalog":
            return False
        details = self._details()
        is_tracked = (
            not details.get("partition_columns")
            or details.get("partition_provider") == "Catalog"
        )
        return details.get("provider", "").lower() in ("parquet", "orc") and is_tracked

    def partitioned_by(self, columns: Collection[str]) -> CatalogTable:
        """Return the table unchanged, since its owner defines the partitioning."""
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_where(self, column: str, value: int) -> DataFrame:
        return (
            self.read()
            .where(col(quoted(column)) == value)
            .withColumn(PARTITION_COLUMN, self._part)
        )

    def read_parts(self, partitions: Collection[str]) -> DataFrame:
        return self.read().where(self._part.isin(list(partitions)))

    def receipt(self, load_id: str | None) -> Counts | None:
        """Return a satellite load's counts, or ``None`` if no current partition holds its commit marker."""
        if load_id is None or not self.is_switchable:
            return None
        marker_name = _commit_marker_name(load_id)
        marker_folders = (
            folder
            for folder in self._folders().values()
            if (folder / marker_name).exists()
        )
        return next(
            (json.loads(folder.read_text(marker_name)) for folder in marker_folders),
            None,
        )

    def append(
        self, df: DataFrame, load_id: str | None = None, audit: Audit = dict
    ) -> Counts:
        """Append rows to the table.

        With a ``load_id``, files are staged, recorded in a manifest and then moved into the table.
        Once the manifest exists, a retry only completes the remaining moves.
        """
        if load_id is None:
            self._insert(df)
            return audit()
        self._require_switchable()
        loads_folder = self._location() / "_loads"
        marker_name = _commit_marker_name(load_id)
        if not (loads_folder / marker_name).exists():
            with self._draft(ManagedFolder(loads_folder, "rows")) as staging:
                staging._insert(df)
                staged_folders = staging._folders()
            self._add_partitions(staged_folders)
            target_folders = self._folders()
            moves = {
                folder.path: target_folders[partition].path
                for partition, folder in staged_folders.items()
            }
            loads_folder.create_text(
                marker_name, json.dumps({"moves": moves, "counts": audit()})
            )
        manifest = json.loads(loads_folder.read_text(marker_name))
        for source_path, target_path in manifest["moves"].items():
            Folder(self.spark, source_path).move_data_files(
                Folder(self.spark, target_path)
            )
        self.spark.catalog.refreshTable(self.name)
        return manifest["counts"]

    def replace_parts(
        self,
        partitions: Collection[str],
        df: DataFrame | None,
        load_id: str | None = None,
        audit: Audit = dict,
    ) -> Counts:
        """Atomically replace the given partitions with ``df`` and log the folders that are no longer referenced."""
        if df is None:
            return audit()
        self._require_switchable()
        previous_folders = self._folders()
        location = self._location()
        sibling = ManagedFolder(
            Folder(self.spark, location.path.rpartition("/")[0]),
            escape_path_name(self._table),
        )
        with self._draft(
            ManagedFolder(location, "_rows") if self._partition_columns else sibling
        ) as staging:
            staging._insert(df)
            append_partitions = {
                row[0] for row in staging.read().select(self._part).distinct().collect()
            }.difference(partitions)
            if append_partitions:
                staging._insert(self.read_parts(append_partitions))
            # A partition can end up empty if the current-row flag is a partition column.
            staging._add_partitions(
                tuple(sorted(json.loads(spec).items())) for spec in partitions
            )
            staged_folders = staging._folders()
            counts = audit()
            for folder in staged_folders.values() if load_id else ():
                folder.create_text(_commit_marker_name(load_id), json.dumps(counts))
            self._switch_to(staging)
        for partition in previous_folders.keys() & staged_folders.keys():
            log.info(
                "%s no longer uses %s", self.name, previous_folders[partition].path
            )
        return counts

    def _switch_to(self, staging: CatalogTable) -> None:
        """Point the table at the staged data. Partitions use the catalog API, as SQL relocates only one at a time."""
        if self._partition_columns:
            self._add_partitions(staging._folders())
            self._session_catalog.alterPartitions(
                self._identifier, staging._partitions()
            )
        else:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_to_sql_literal(staging._location().path)}"
            )
        self.spark.catalog.refreshTable(self.name)

    @contextmanager
    def _draft(self, folder: ManagedFolder) -> Iterator[CatalogTable]:
        """Yield an empty staging table with the same layout in ``folder``.

        The table is external, so its files remain after it is dropped.
        """
        staging = CatalogTable(
            self.spark, self._catalog, self._dataset, f"strongroom_draft_{uuid4().hex}"
        )
        self.spark.sql(
            f"CREATE TABLE {staging._short_name} LIKE {self._short_name} LOCATION {_to_sql_literal(folder.path)}"
        )
        try:
            yield staging
        finally:
            self.spark.sql(f"DROP TABLE {staging.name}")

    def _insert(self, df: DataFrame) -> None:
        """Insert ``df`` in the table's column order, because ``insertInto`` resolves columns by position."""
        df.select(*map(quoted, self.schema.names)).write.insertInto(self.name)

    def _add_partitions(self, partitions: Iterable[_Partition]) -> None:
        """Register any missing partitions as empty partitions."""
        specs = [
            ", ".join(
                f"{quoted(name)} = {_to_sql_literal(value)}" for name, value in pairs
            )
            for pairs in partitions
        ]
        if clauses := " ".join(f"PARTITION ({spec})" for spec in specs if spec):
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def _folders(self) -> dict[_Partition, Folder]:
        if not self._partition_columns:
            return {(): self._location()}
        as_java = self.spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
        as_path = self.spark._jvm.org.apache.hadoop.fs.Path
        return {
            tuple(sorted(as_java(entry.spec()).items())): Folder(
                self.spark, as_path(entry.location()).toString()
            )
            for entry in as_java(self._partitions())
        }

    def _partitions(self):
        return self._session_catalog.listPartitions(
            self._identifier, self.spark._jvm.scala.Option.empty()
        )

    @property
    def _session_catalog(self):
        return self.spark._jsparkSession.sessionState().catalog()

    @property
    def _identifier(self):
        return (
            self.spark._jsparkSession.sessionState()
            .sqlParser()
            .parseTableIdentifier(self._short_name)
        )

    @cached_property
    def _partition_columns(self) -> list[str]:
        return (
            self._details().get("partition_columns", []) if self.is_switchable else []
        )

    @property
    def _part(self) -> Column:
        """A row's partition values as JSON. Filters on this expression use partition pruning."""
        values = [
            col(quoted(name)).cast("string").alias(name)
            for name in self._partition_columns
        ]
        return (
            to_json(struct(*values), {"ignoreNullFields": "false"})
            if values
            else lit("{}")
        )

    def _location(self) -> Folder:
        return Folder(self.spark, self._details()["location"])

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _require_switchable(self) -> None:
        if not self.is_switchable:
            raise TableStateError(
                f"{self.name} must be a Parquet or ORC table of the session catalog for this load"
            )


def _commit_marker_name(load_id: str) -> str:
    """Return a load's commit marker file name. The leading underscore stops Spark from reading it as data."""
    return f"_load-{hashed_name(load_id)}.json"


def _to_sql_literal(value: str | None) -> str:
    """Format a string as a SQL literal. ``None`` and Hive's default partition name become ``NULL``."""
    return (
        "NULL"
        if value in (None, "__HIVE_DEFAULT_PARTITION__")
        else "'" + re.sub(r"(['\\])", r"\\\1", value) + "'"
    )
