"""Parquet tables with atomic commits and load tracking, which plain Parquet lacks.

Overwriting a path deletes the old data before the new data is durable. Instead, every change is written to a new
folder, and a small commit file then lists the folders (*partitions*) that make up the table. A job that fails
before committing leaves only orphan files, which readers never see.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, nvl, regexp_extract
from pyspark.sql.types import StructType

from strongroom.errors import SchemaMismatchError, TableStateError
from strongroom.functions.columns import quoted
from strongroom.sources.files import Folder, ManagedFolder, hashed_name
from strongroom.sources.literals import empty_table

Counts = dict[str, int]
Audit = Callable[[], Counts]

PARTITION_COLUMN = "_part"
PARTITION = "strongroom_partition"


@dataclass(frozen=True)
class _Commit:
    """A table snapshot, with the ID and counts of the load that produced it."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    load_id: str | None = None
    counts: Counts = field(default_factory=dict)


class StoredTable:
    """A snapshot of a table as of first access, plus any changes committed through this instance.

    Writes with a ``load_id`` are idempotent: a load that is already committed is skipped. The ``audit`` callback
    runs after the files are written but before they are visible, and returns the counts to store with the commit.

    Columns outside the table schema are stored as hidden metadata columns. Readers must request them
    explicitly, as in ``read(notes="action string")``.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._log = folder / "_commits"
        self._own_folders: dict[str, ManagedFolder] = {}

    def exists(self) -> bool:
        return self.version > 0

    @property
    def version(self) -> int:
        """The number of commits so far, including the one that created the table."""
        return self._head.version

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise TableStateError(f"there is no table at {self.folder.path}")
        return StructType.fromJson(self._head.schema)

    def partitioned_by(self, columns: Sequence[str]) -> StoredTable:
        """Partition subsequent writes by the ``partition_name`` of ``columns``, unless already partitioned."""
        self._head = replace(
            self._head, partition_by=self._head.partition_by or list(columns)
        )
        return self

    def read(self, notes: str = "") -> DataFrame:
        return self.read_parts(self._head.folders, notes)

    def read_where(self, column: str, value: int) -> DataFrame:
        """Read rows where ``column`` equals ``value``, adding ``PARTITION_COLUMN``. Prune partitions if possible."""
        folders = self._head.folders
        if column in self._head.partition_by[:1]:
            folders = [
                name
                for name in folders
                if "/" not in name or f"/{PARTITION}={value}_" in f"{name}_"
            ]
        return self.read_with_parts(folders).where(F.col(quoted(column)) == value)

    def read_with_parts(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), adding ``PARTITION_COLUMN``."""
        partitions = self._head.folders if partitions is None else partitions
        partition_path = regexp_extract(
            "_metadata.file_path", rf"(rows-\w+(/{PARTITION}=[^/]*)?)/[^/]*$", 1
        )
        return self.read_parts(partitions).withColumn(
            PARTITION_COLUMN, partition_path if partitions else lit("")
        )

    def read_parts(self, partitions: Collection[str], notes: str = "") -> DataFrame:
        schema = (
            StructType([*self.schema, *StructType.fromDDL(notes)])
            if notes
            else self.schema
        )
        if not partitions:
            return empty_table(self.folder.spark, schema)
        return self.folder.spark.read.schema(schema).parquet(
            *[(self.folder / name).path for name in partitions]
        )

    def added_since(self, version: int, notes: str = "") -> DataFrame:
        """Read the files written after ``version``. For an append-only table, these hold just the new rows."""
        return self.read_parts(
            set(self._head.folders) - set(self._commit_at(version).folders), notes
        )

    def written_by(self, load_id: str, notes: str = "") -> DataFrame:
        """Return the rows written by the given load."""
        commit = self._commit_of(load_id)
        return self.read_parts(
            set(commit.folders) - set(self._commit_at(commit.version - 1).folders),
            notes,
        )

    def receipt(self, load_id: str | None) -> Counts | None:
        """Return the counts of any past load, or ``None`` if it was never committed to this table."""
        commit = self._commit_of(load_id) if load_id else None
        return commit and commit.counts

    def create(
        self, schema: StructType, data_folder: ManagedFolder | None = None
    ) -> None:
        """Create the table, either empty or from the files already written to its subfolder ``data_folder``."""
        if self.exists():
            raise TableStateError(f"there is a table at {self.folder.path} already")
        if data_folder:
            self._own_folders[data_folder.name] = data_folder
        self._publish(
            schema, _list_partitions(data_folder) if data_folder else [], None, {}
        )

    def append(
        self, df: DataFrame, load_id: str | None = None, audit: Audit = dict
    ) -> Counts:
        """Append rows, creating the table if needed."""
        return self.replace_parts([], df, load_id, audit)

    def replace(
        self, df: DataFrame, load_id: str | None = None, audit: Audit = dict
    ) -> Counts:
        """Overwrite all rows, creating the table if needed. ``df`` may be derived from the table itself."""
        return self.replace_parts(self._head.folders, df, load_id, audit)

    def redefine(self, df: DataFrame) -> None:
        """Overwrite the data and the schema in a single commit."""
        self._publish(df.schema, self._write(df), None, {})

    def replace_parts(
        self,
        partitions: Collection[str],
        df: DataFrame | None,
        load_id: str | None = None,
        audit: Audit = dict,
    ) -> Counts:
        """Replace the given partitions with ``df``. If ``df`` is ``None``, record the load without writing data."""
        if (counts := self.receipt(load_id)) is not None:
            return counts
        schema = self.schema if self.exists() else df.schema
        folders = [name for name in self._head.folders if name not in partitions]
        if df is not None:
            input_types = dict(df.dtypes)
            if mismatched := [
                col.name
                for col in schema
                if input_types.get(col.name) != col.dataType.simpleString()
            ]:
                raise SchemaMismatchError(
                    f"rows for {self.folder.path} lack or mistype the columns {mismatched}"
                )
            folders += self._write(df)
        counts = audit()
        if load_id or df is not None:
            self._publish(schema, folders, load_id, counts)
        return counts

    def purge(self) -> list[str]:
        """Delete unreferenced partitions written by this instance, and return the paths of other unreferenced ones.

        Files from earlier runs are not deleted, as they may still have active readers. Cleaning them up
        is left to the storage owner's retention job.
        """
        orphan_paths = []
        for name in [name for name in self.folder.names() if name.startswith("rows-")]:
            partitions = set(_list_partitions(self.folder / name))
            unused = (
                [name]
                if partitions.isdisjoint(self._head.folders)
                else sorted(partitions.difference(self._head.folders))
            )
            for partition in unused:
                if name in self._own_folders:
                    self._own_folders[name].remove(partition.partition("/")[2])
                else:
                    orphan_paths.append((self.folder / partition).path)
        return orphan_paths

    def _write(self, df: DataFrame) -> list[str]:
        data_folder = ManagedFolder(self.folder, "rows")
        partition_by = self._head.partition_by
        self._own_folders[data_folder.name] = data_folder
        writer = (
            df.withColumn(
                PARTITION, partition_name(df, partition_by)
            ).write.partitionBy(PARTITION)
            if partition_by
            else df.write
        )
        writer.parquet(data_folder.path)
        return _list_partitions(data_folder)

    @cached_property
    def _head(self) -> _Commit:
        versions = [
            int(name.removesuffix(".json"))
            for name in self._log.names()
            if name.endswith(".json")
        ]
        return self._commit_at(max(versions, default=0))

    def _commit_at(self, version: int) -> _Commit:
        return (
            _Commit(**json.loads(self._log.read_text(f"{version:010}.json")))
            if version
            else _Commit()
        )

    def _commit_of(self, load_id: str) -> _Commit | None:
        """Return the commit made by a load, if any.

        A load records its target version before committing. The commit at that version shows whether it succeeded.
        """
        claimed_versions = [
            int(name) for name in self._claims(load_id).names() if name.isdigit()
        ]
        commits = (
            self._commit_at(version)
            for version in claimed_versions
            if version <= self.version
        )
        return next((commit for commit in commits if commit.load_id == load_id), None)

    def _claims(self, load_id: str) -> Folder:
        return self.folder / "_loads" / hashed_name(load_id)

    def _publish(
        self,
        schema: StructType,
        folders: Sequence[str],
        load_id: str | None,
        counts: Counts,
    ) -> None:
        version = self.version + 1
        commit = _Commit(
            version,
            schema.toNullable().jsonValue(),
            self._head.partition_by,
            folders,
            load_id,
            counts,
        )
        if load_id and str(version) not in self._claims(load_id).names():
            self._claims(load_id).create_text(str(version), load_id)
        try:
            self._log.create_text(f"{version:010}.json", json.dumps(asdict(commit)))
        except FileExistsError as error:
            raise TableStateError(
                f"another writer changed {self.folder.path} in the meantime"
            ) from error
        self._head = commit


def partition_name(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build the partition value: the first column as an integer, then the month of each other date or timestamp."""
    prefix = F.col(quoted(columns[0])).try_cast("long").cast("string")
    dtypes = dict(df.dtypes)
    time_cols = [
        F.col(quoted(name))
        for name in columns[1:]
        if dtypes.get(name, "").startswith(("date", "timestamp"))
    ]
    return concat_ws(
        "_",
        nvl(prefix, lit("null")),
        *[col.cast("string").substr(1, 7) for col in time_cols],
    )


def _list_partitions(data_folder: Folder) -> list[str]:
    name = data_folder.path.rpartition("/")[2]
    entries = data_folder.names()
    partitions = [
        f"{name}/{entry}" for entry in entries if entry.startswith(f"{PARTITION}=")
    ]
    return (
        [name] if any(entry.endswith(".parquet") for entry in entries) else partitions
    )
