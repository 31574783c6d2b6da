"""Collections of tables addressed by dataset and name."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from strongroom.functions.columns import map_lookup, quoted
from strongroom.session import run_in_parallel
from strongroom.sources.files import Folder, ManagedFolder, escape_path_name
from strongroom.sources.tables import (
    PARTITION,
    Audit,
    Counts,
    StoredTable,
    partition_name,
)


class TargetTable(Protocol):
    """The interface that a load target must implement. See ``StoredTable`` for method documentation."""

    @property
    def schema(self) -> StructType: ...

    def partitioned_by(self, columns: Sequence[str]) -> TargetTable: ...

    def read_where(self, column: str, value: int) -> DataFrame: ...

    def read_parts(self, partitions: Collection[str]) -> DataFrame: ...

    def receipt(self, load_id: str | None) -> Counts | None: ...

    def append(self, df: DataFrame, load_id: str | None, audit: Audit) -> Counts: ...

    def replace_parts(
        self,
        partitions: Collection[str],
        df: DataFrame | None,
        load_id: str | None,
        audit: Audit,
    ) -> Counts: ...


class Sources(Protocol):
    """Tables that can be read by name."""

    def columns(
        self, dataset: str, name: str, catalog: str | None = None
    ) -> list[str] | None:
        """Return the table's column names, or ``None`` if the table does not exist."""

    def read(
        self, dataset: str, name: str, catalog: str | None = None
    ) -> DataFrame: ...


class Targets(Sources, Protocol):
    """Tables that can be both read and written by name."""

    def table(
        self, dataset: str, name: str, catalog: str | None = None
    ) -> TargetTable: ...


class Warehouse:
    """Stored tables located at ``<root>/<dataset>/<name>``. Catalog names are ignored."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def table(self, dataset: str, name: str, catalog: str | None = None) -> StoredTable:
        return StoredTable(_get_table_folder(self.root, dataset, name))

    def columns(
        self, dataset: str, name: str, catalog: str | None = None
    ) -> list[str] | None:
        table = self.table(dataset, name)
        return table.schema.names if table.exists() else None

    def read(self, dataset: str, name: str, catalog: str | None = None) -> DataFrame:
        return self.table(dataset, name).read()

    def save(self, dataset: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the stored data."""
        table = self.table(dataset, name)
        table.replace(df)
        return table.read()

    def save_all(
        self, dataset: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Save several tables in parallel."""
        return dict(
            zip(
                tables,
                run_in_parallel(
                    self.spark,
                    lambda name: self.save(dataset, name, tables[name]),
                    tables,
                ),
            )
        )

    def names(self, dataset: str) -> list[str]:
        """List the table names in a dataset."""
        names = map(unquote, (self.root / escape_path_name(dataset)).names())
        return [name for name in names if self.table(dataset, name).exists()]

    def datasets(self) -> list[str]:
        return [unquote(name) for name in self.root.names() if not name.startswith("_")]

    def unstack(
        self,
        source: StackedTables,
        dataset: str,
        names: Iterable[str],
        partition_by: Sequence[str],
    ) -> dict[str, StoredTable]:
        """Return the named tables, importing any missing ones from ``source`` in a single pass."""
        tables = {
            name: self.table(dataset, name).partitioned_by(partition_by)
            for name in names
        }
        new_table_ids = {
            name: i for i, name in enumerate(tables) if not tables[name].exists()
        }
        if not new_table_ids:
            return tables
        table_col = source.by
        staging = ManagedFolder(self.root, "_import")
        df = source.datasets[dataset].where(col(table_col).isin(list(new_table_ids)))
        data_cols = dict.fromkeys(
            column for name in new_table_ids for column in source.columns(dataset, name)
        )
        partition_cols = [
            map_lookup(table_col, new_table_ids).alias(table_col),
            partition_name(df, partition_by).alias(PARTITION),
        ]
        df.select(*map(quoted, data_cols), *partition_cols).write.partitionBy(
            table_col, PARTITION
        ).parquet(staging.path)

        def import_table(name: str) -> None:
            staged_name = f"{table_col}={new_table_ids[name]}"
            folder = ManagedFolder(tables[name].folder, "rows")
            if (staging / staged_name).exists():
                staging.hand_over(staged_name, folder)
            tables[name].create(source.schema(dataset, name), folder)

        run_in_parallel(self.spark, import_table, new_table_ids)
        staging.remove()
        return tables


class ParquetFolders:
    """Read-only sources stored as plain Parquet in ``<root>/<dataset>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)

    def columns(
        self, dataset: str, name: str, catalog: str | None = None
    ) -> list[str] | None:
        return (
            self.read(dataset, name).columns
            if _get_table_folder(self.root, dataset, name).exists()
            else None
        )

    def read(self, dataset: str, name: str, catalog: str | None = None) -> DataFrame:
        return self.root.spark.read.parquet(
            _get_table_folder(self.root, dataset, name).path
        )


class StackedTables:
    """Read-only sources where each dataset is one DataFrame and the discriminator column ``by`` holds the table name.

    A name with no matching rows is an empty table. ``excluded_columns`` lists the columns to drop from each table.
    """

    def __init__(
        self,
        datasets: Mapping[str, DataFrame],
        by: str,
        excluded_columns: Mapping[str, Iterable[str]] | None = None,
    ):
        self.datasets = datasets
        self.by = by
        self._unused = excluded_columns or {}

    def schema(self, dataset: str, name: str) -> StructType:
        return StructType(
            [
                column
                for column in self.datasets[dataset].schema
                if column.name not in self._hidden(name)
            ]
        )

    def columns(
        self, dataset: str, name: str, catalog: str | None = None
    ) -> list[str] | None:
        return self.schema(dataset, name).names if dataset in self.datasets else None

    def read(self, dataset: str, name: str, catalog: str | None = None) -> DataFrame:
        return (
            self.datasets[dataset].where(col(self.by) == name).drop(*self._hidden(name))
        )

    def _hidden(self, name: str) -> set[str]:
        return {self.by, *self._unused.get(name, ())}


def _get_table_folder(root: Folder, dataset: str, name: str) -> Folder:
    return root / escape_path_name(dataset) / escape_path_name(name)
