"""Load specifications: source-to-target mappings and their load rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from enum import Enum
from itertools import count
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from strongroom.errors import InvalidSpecError
from strongroom.session import run_in_parallel
from strongroom.sources.files import Folder

# Use RFC 4180 quoting. The unused null marker distinguishes a quoted empty string ("") from a missing field.
_CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\0"}


class TableType(Enum):
    """The six load rules and their ``table_type`` values, ordered with parent tables before child tables."""

    HUB = "hub"
    LINK = "lnk"
    SAME_AS_LINK = "same_as_lnk"
    SATELLITE = "sat"
    MULTI_ACTIVE_SATELLITE = "sat_subseq"
    LINK_SATELLITE = "sat_lnk"

    @property
    def is_versioned(self) -> bool:
        """True for satellites; hubs and links are insert-only."""
        return self not in (TableType.HUB, TableType.LINK, TableType.SAME_AS_LINK)


@dataclass(frozen=True, kw_only=True)
class LoadSpec:
    """The specification of a single load. The first nine fields are the columns of a spec file.

    ``project`` is the catalog of both tables, and ``tgt_partition_id`` is the source system within which hub or
    link keys are matched. All fields are optional here; the ``validation`` module checks whether the load can run.
    """

    project: str | None = None
    src_dataset_nm: str | None = None
    src_datastore_nm: str | None = None
    src_datastore_hashkey_nm: str | None = None
    tgt_dataset_nm: str | None = None
    tgt_datastore_nm: str | None = None
    tgt_datastore_hashkey_nm: str | None = None
    tgt_partition_id: int | None = None
    table_type: str | None = None
    spec_id: int = 1
    flow: str | None = None

    @property
    def rule(self) -> TableType | None:
        """The load rule matching ``table_type`` (case-insensitive), or ``None`` if there is no match."""
        return next(
            (
                rule
                for rule in TableType
                if rule.value == (self.table_type or "").lower()
            ),
            None,
        )

    @property
    def is_complete(self) -> bool:
        """True if the fields required by every table type are all set."""
        return all(
            getattr(self, name) for name in SPEC_COLUMNS if name != "tgt_partition_id"
        )

    @property
    def source(self) -> tuple[str, str, str]:
        return self.src_dataset_nm, self.src_datastore_nm, self.project

    @property
    def target(self) -> tuple[str, str, str]:
        return self.tgt_dataset_nm, self.tgt_datastore_nm, self.project


SPEC_COLUMNS = [
    field.name for field in fields(LoadSpec) if field.name not in ("spec_id", "flow")
]


def read_specs(spark: SparkSession, paths: Sequence[str]) -> list[LoadSpec]:
    """Read specs from CSV files and return them ordered by ``spec_id``.

    Columns are matched by header name and may be in any order or omitted. Records without a ``spec_id`` are
    numbered in read order. If there is no ``flow`` column, it defaults to the file name without its extension.
    """

    def read_records(path: str) -> list[dict]:
        if not Folder(spark, path).exists():
            raise InvalidSpecError(f"there is no specification file {path}")
        df = spark.read.options(**_CSV_OPTIONS).csv(path)
        if not set(df.columns) & set(SPEC_COLUMNS):
            raise InvalidSpecError(
                f"{path} does not start with a header such as {','.join(SPEC_COLUMNS)}"
            )
        return [
            {"flow": PurePosixPath(path).stem} | row.asDict() for row in df.collect()
        ]

    records = [
        record
        for file_records in run_in_parallel(spark, read_records, paths)
        for record in file_records
    ]
    spec_ids = [_try_parse_int(record.get("spec_id")) for record in records]
    explicit_ids = [spec_id for spec_id in spec_ids if spec_id is not None]
    if len(set(explicit_ids)) < len(explicit_ids):
        raise InvalidSpecError(f"a spec_id is used twice in {list(paths)}")

    auto_ids = count(max(explicit_ids, default=0) + 1)
    specs = []
    for spec_id, record in zip(spec_ids, records):
        values = {name: record.get(name) for name in SPEC_COLUMNS}
        values["tgt_partition_id"] = _try_parse_int(values["tgt_partition_id"])
        specs.append(
            LoadSpec(
                **values,
                spec_id=next(auto_ids) if spec_id is None else spec_id,
                flow=record["flow"],
            )
        )
    return sorted(specs, key=lambda spec: spec.spec_id)


def write_specs(specs: Sequence[LoadSpec], folder: Folder, file_name: str) -> str:
    """Write a new spec file and return its path. The ``tgt_partition_id`` column is omitted if no spec sets it."""
    has_systems = any(spec.tgt_partition_id is not None for spec in specs)
    columns = [
        "spec_id",
        "flow",
        *[
            column
            for column in SPEC_COLUMNS
            if has_systems or column != "tgt_partition_id"
        ],
    ]
    rows = [
        columns,
        *[
            [_quote_csv_field(getattr(spec, column)) for column in columns]
            for spec in specs
        ],
    ]
    folder.create_text(file_name, "".join(",".join(row) + "\n" for row in rows))
    return (folder / file_name).path


def _try_parse_int(text: str | None) -> int | None:
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def _quote_csv_field(value: object) -> str:
    return "" if value is None else '"' + str(value).replace('"', '""') + '"'
