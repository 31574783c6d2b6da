"""Checksum-based satellite versioning.

Every source row is compared with the target's current rows (flag 1) as they were before the load:

* An unmatched source row is inserted. A null in any key column never matches.
* A current row whose checksum differs is closed (flag 0), and the source row is inserted in its place.
* Nothing changes if the checksums are equal or either is null. The payload is never compared.
* If a key that would change is duplicated in the source, the entire batch is rejected as ambiguous.

Inserted rows keep all their source values, including the flag, and closing a row changes only its flag.
Dates are not compared: the most recently loaded batch is current.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    first,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from strongroom.control import CONTROL, ControlColumns
from strongroom.errors import AmbiguousBatchError, SchemaMismatchError
from strongroom.functions.columns import all_not_null
from strongroom.operators.alignment import (
    ColumnMatchMode,
    align_columns,
    align_to_schema,
)
from strongroom.operators.changes import (
    find_ambiguous_keys,
    checksum_range,
    current_rows,
    differs_from_range,
)
from strongroom.operators.joins import join_key_table, lookup_join
from strongroom.operators.keyed import KeyedRows
from strongroom.operators.rows import get_latest_rows

ACTION_COLUMN = "_action"
INSERT_NEW = "insert_new"
INSERT_CHANGED = "insert_changed"
CLOSE_CHANGED = "close_changed"
CLOSE_ABSENT = "close_absent"
AMBIGUOUS = "ambiguous"
INSERTS = (INSERT_NEW, INSERT_CHANGED)
CLOSES = (CLOSE_CHANGED, CLOSE_ABSENT)

_MATCH_COLUMN = "_match"
_PACKED_KEY_COLUMNS = ("_key", "_sub_key")


@dataclass(frozen=True)
class SatelliteRule:
    """Defines how a source is merged into a satellite whose hash key column is ``key``.

    In a ``multi_active`` satellite, each sub-sequence of a key is versioned independently. If the source is a full
    ``snapshot``, unmatched current rows are closed. See ``map_columns`` for ``source_key`` and ``by``.
    """

    key: str
    multi_active: bool = False
    snapshot: bool = False
    source_key: str | None = None
    by: ColumnMatchMode = "name"
    control: ControlColumns = CONTROL

    def next_state(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the satellite after the load. Eagerly raises ``AmbiguousBatchError`` for an ambiguous batch."""
        existing_df = target.select(
            *self._keys(self.key), self.control.checksum, self.control.flag
        )
        ambiguous_df = find_ambiguous_keys(
            existing_df,
            self.staged_keys(target.schema, source),
            self._keys(self.key),
            self.control,
        )
        count, example = ambiguous_df.agg(F.count("*"), F.min(self.key)).first()
        if count:
            raise AmbiguousBatchError(
                f"the batch repeats {count} keys that it would change, such as {example}"
            )
        return self.actions(target, source).drop(ACTION_COLUMN)

    def actions(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the satellite after the load, adding ``ACTION_COLUMN``, which is null for unchanged rows.

        An ambiguous batch does not raise. The affected current rows get the action ``AMBIGUOUS``,
        so callers can count them along with the other actions.
        """
        source, join_key = align_to_schema(
            source, target.schema, self.key, self.source_key, self.by
        )
        current_df = _pack_rows(
            current_rows(target, self.control), self._keys(self.key), self.control
        )
        staged_df = _pack_rows(source, self._keys(join_key), self.control)
        return _merge(target, current_df, staged_df, lit(self.snapshot), self.control)

    def decisions(
        self, current_df: DataFrame, staged_df: DataFrame, carried: str
    ) -> DataFrame:
        """Return one row per change: keys, checksum, ``ACTION_COLUMN`` and the current row's ``carried`` column.

        ``current_df`` holds the current rows and ``staged_df`` comes from ``staged_keys``. No payload is read.
        """
        flag_col = self.control.flag
        target = current_df.select(*staged_df.columns, carried).withColumn(
            flag_col, lit(1)
        )
        source = staged_df.withColumns({carried: lit(None), flag_col: lit(1)})
        aligned_rule = replace(self, source_key=None, by="name")
        return (
            aligned_rule.actions(target, source)
            .where(col(ACTION_COLUMN).isNotNull())
            .drop(flag_col)
        )

    def with_closes(
        self, existing_df: DataFrame, decisions_df: DataFrame, close_count: int
    ) -> DataFrame:
        """Set the flag and ``ACTION_COLUMN`` on the ``close_count`` rows to close in a subset of the satellite."""
        version_key = struct(*self._keys(self.key), self.control.checksum)
        closes_df = (
            decisions_df.where(col(ACTION_COLUMN).isin(*CLOSES))
            .select(version_key.alias(_MATCH_COLUMN), ACTION_COLUMN)
            .distinct()
        )
        candidates_df = existing_df.withColumn(
            _MATCH_COLUMN, when(self.control.is_current, version_key)
        )
        joined_df = join_key_table(
            candidates_df, closes_df, close_count, [_MATCH_COLUMN], "left"
        ).drop(_MATCH_COLUMN)
        return joined_df.withColumn(
            self.control.flag, _updated_current_flag(existing_df, self.control)
        )

    def inserts(
        self,
        schema: StructType,
        source: DataFrame,
        decisions_df: DataFrame,
        insert_count: int,
    ) -> DataFrame:
        """Return the ``insert_count`` rows to insert, with all their columns and ``ACTION_COLUMN``."""
        source, join_key = align_to_schema(
            source, schema, self.key, self.source_key, self.by
        )

        def build_member_key(key: str) -> Column:
            return struct(
                *[
                    col(name).alias(alias)
                    for name, alias in zip(self._keys(key), _PACKED_KEY_COLUMNS)
                ]
            )

        # Each row of a new key is inserted once. A changed key's single source row is inserted once per closed row.
        insert_keys_df = decisions_df.select(
            build_member_key(self.key).alias(_MATCH_COLUMN), ACTION_COLUMN
        )
        action = col(ACTION_COLUMN)
        insert_keys_df = (
            insert_keys_df.where(action == INSERT_NEW)
            .distinct()
            .union(insert_keys_df.where(action == INSERT_CHANGED))
        )
        return join_key_table(
            source.withColumn(_MATCH_COLUMN, build_member_key(join_key)),
            insert_keys_df,
            insert_count,
            [_MATCH_COLUMN],
            "inner",
        ).drop(_MATCH_COLUMN)

    def staged_keys(self, schema: StructType, source: DataFrame) -> DataFrame:
        """Return the source's keys and checksums, with names and types aligned to the target ``schema``."""
        source, join_key = align_to_schema(
            source, schema, self.key, self.source_key, self.by
        )
        return source.select(
            *self._keys(join_key), self.control.checksum
        ).withColumnRenamed(join_key, self.key)

    def _keys(self, hash_key: str) -> list[str]:
        return (
            [hash_key, self.control.sub_sequence] if self.multi_active else [hash_key]
        )


def load_satellite(
    target: DataFrame, source: DataFrame, key: str, **options
) -> DataFrame:
    """Return the satellite after merging the source. Keys missing from the source stay current.

    ``options`` are the ``source_key``, ``by`` and ``control`` fields of ``SatelliteRule``.
    """
    return SatelliteRule(key, **options).next_state(target, source)


def load_multi_active_satellite(
    target: DataFrame, source: DataFrame, key: str, **options
) -> DataFrame:
    """Like ``load_satellite``, but each sub-sequence of a key is versioned independently."""
    return SatelliteRule(key, multi_active=True, **options).next_state(target, source)


def load_link_satellite(
    target: DataFrame, source: DataFrame, key: str, **options
) -> DataFrame:
    """Like ``load_satellite``, but the source is a full snapshot and keys missing from it are closed.

    A partial or empty source therefore closes valid rows; see ``snapshots.check_completeness``.
    """
    return SatelliteRule(key, snapshot=True, **options).next_state(target, source)


def load_member_sets(
    target: DataFrame, source: DataFrame, key: str, control: ControlColumns = CONTROL
) -> DataFrame:
    """Load a multi-active satellite from a source that holds the complete member set for each of its keys.

    Members missing from a supplied set are closed, while keys absent from the source are unchanged.
    Members are deduplicated to their latest record, so the batch is never ambiguous.
    """
    keys = [key, control.sub_sequence]
    members_df = align_columns(source, target.schema).dropna(subset=keys)
    source_keys_df = (
        members_df.select(col(key).alias("_key"))
        .distinct()
        .withColumn("_is_named", lit(True))
    )
    current_df = lookup_join(
        _pack_rows(current_rows(target, control), keys, control),
        source_keys_df,
        ["_key"],
    )
    latest_df = align_columns(
        get_latest_rows(members_df, keys, [control.record_id]), target.schema
    )
    return _merge(
        target,
        current_df,
        _pack_rows(latest_df, keys, control),
        col("_is_named"),
        control,
    ).drop(ACTION_COLUMN)


def validate_batch(
    source: DataFrame, keys: Sequence[str], control: ControlColumns = CONTROL
) -> DataFrame:
    """Deduplicate the source and add a rejection ``reason``, null for valid rows. Valid rows are never ambiguous.

    The first applicable reason is used: ``null_key``, ``null_checksum``, ``not_current``, ``conflict`` (the
    key's remaining rows have different checksums) or ``repeat`` (a later row has the same checksum).
    """
    invalid_reason = (
        when(~all_not_null(keys), "null_key")
        .when(col(control.checksum).isNull(), "null_checksum")
        .when(~control.is_current, "not_current")
    )
    is_valid = col("reason").isNull()
    aggregates = checksum_range(when(is_valid, col(control.checksum)))
    aggregates["_last"] = F.max(when(is_valid, col(control.record_id)))
    duplicate_reason = when(differs_from_range(control.checksum), "conflict").when(
        col(control.record_id) < col("_last"), "repeat"
    )
    keyed_rows = KeyedRows.of(
        source.withColumn("reason", invalid_reason), keys, [control.record_id]
    ).without_copies()
    return (
        keyed_rows.with_totals(**aggregates)
        .rows()
        .withColumn("reason", coalesce("reason", duplicate_reason))
        .drop(*aggregates)
    )


def _pack_rows(
    df: DataFrame, keys: Sequence[str], control: ControlColumns
) -> DataFrame:
    """Select the keys and checksum under fixed names, and pack the full row into a pass-through struct."""
    return df.select(
        *[col(key).alias(name) for key, name in zip(keys, _PACKED_KEY_COLUMNS)],
        col(control.checksum).alias("_checksum"),
        struct("*").alias("_row"),
    )


def _merge(
    target: DataFrame,
    current_df: DataFrame,
    staged_df: DataFrame,
    close_if_absent: Column,
    control: ControlColumns,
) -> DataFrame:
    """Group current and staged rows by key in one shuffle and derive each row's action from per-key aggregates.

    A changed current row emits its own replacement, which avoids a join and its fan-out.
    Non-current rows bypass the shuffle.
    """
    if ACTION_COLUMN in target.columns:
        raise SchemaMismatchError(f"the column name {ACTION_COLUMN} is reserved")
    keys = [name for name in _PACKED_KEY_COLUMNS if name in staged_df.columns]
    is_staged, row = col("_staged"), col("_row")
    combined_df = current_df.withColumn("_staged", lit(False)).unionByName(
        staged_df.withColumn("_staged", lit(True)), allowMissingColumns=True
    )
    keyed_rows = KeyedRows.of(combined_df, keys).with_totals(
        _staged_rows=count_if(is_staged),
        _current_rows=count_if(~is_staged),
        _replacement=first(when(is_staged, row), ignorenulls=True),
        **checksum_range(when(is_staged, col("_checksum"))),
    )

    is_matched = all_not_null(keys) & (least("_staged_rows", "_current_rows") > 0)
    is_changed = is_matched & differs_from_range("_checksum")
    actions = (
        when(is_staged, when(~is_matched, lit([INSERT_NEW])))
        .when(is_changed & (col("_staged_rows") > 1), lit([AMBIGUOUS]))
        .when(is_changed, lit([CLOSE_CHANGED, INSERT_CHANGED]))
        .when(~is_matched & close_if_absent, lit([CLOSE_ABSENT]))
        .otherwise(lit([None]))
    )
    action = col(ACTION_COLUMN)
    merged_df = (
        keyed_rows.rows()
        .select("_row", "_replacement", explode(actions).alias(ACTION_COLUMN))
        .select(
            when(action == INSERT_CHANGED, col("_replacement"))
            .otherwise(row)
            .alias("_row"),
            ACTION_COLUMN,
        )
        .select("_row.*", ACTION_COLUMN)
        .withColumn(control.flag, _updated_current_flag(target, control))
    )
    return merged_df.unionByName(
        target.where(~control.is_current), allowMissingColumns=True
    )


def _updated_current_flag(satellite: DataFrame, control: ControlColumns) -> Column:
    closed_flag = lit(0).cast(dict(satellite.dtypes)[control.flag])
    return when(col(ACTION_COLUMN).isin(*CLOSES), closed_flag).otherwise(
        col(control.flag)
    )
