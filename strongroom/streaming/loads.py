"""Incremental micro-batch loads that persist their state in tables.

A data vault must detect existing keys and duplicates no matter how late they arrive, so a watermark could never
evict this state. State in Parquet is cheap to retain, is shared with batch loads, and outlives the stream.
Each load is called as ``load(batch_df, load_id)`` and may be retried with the same ID after a restart.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, struct, when
from pyspark.sql.types import StructType

from strongroom.control import CONTROL, ControlColumns
from strongroom.functions.columns import as_flag, is_distinct
from strongroom.operators.joins import join_key_table, anti_join
from strongroom.operators.keyed import KeyedRows, Lag, RunningMax
from strongroom.operators.rows import get_latest_rows
from strongroom.operators.satellites import SatelliteRule
from strongroom.plans.loads import merge_satellite
from strongroom.sources.scratch import Checkpoint, materialize
from strongroom.sources.tables import PARTITION_COLUMN, StoredTable

log = logging.getLogger(__name__)

LATEST_CHANGE_COLUMN = "newest_change_ts"


@dataclass(frozen=True)
class RegisterLoad:
    """Inserts new keys into a hub or link, keeping the row from the first batch that contains each key.

    A batch must have at most one row per key. Materialize it first, so that Spark knows its size and can
    broadcast a small batch instead of shuffling the target table's keys.
    """

    register: StoredTable
    keys: Sequence[str]
    system: int
    control: ControlColumns = CONTROL

    def __call__(self, batch_df: DataFrame, load_id: str) -> None:
        existing_df = self.register.read_where(self.control.system, self.system)
        self.register.append(anti_join(batch_df, existing_df, self.keys), load_id)


@dataclass(frozen=True)
class SnapshotLoad:
    """Merges the full snapshots in a batch into a link satellite in date order.

    The latest snapshot is stored in ``newest``. If more rows arrive for that date, the snapshot is rolled back
    and reapplied with the combined rows. Rows for earlier dates are written to the ``late`` table.
    ``day`` and ``closed_on`` name the satellite columns holding the dates on which a row was inserted and closed.
    """

    satellite: StoredTable
    newest: StoredTable
    late: StoredTable
    key: str
    day: str
    closed_on: str
    control: ControlColumns = CONTROL

    def __call__(self, batch_df: DataFrame, load_id: str) -> None:
        """Apply one micro-batch. Rows with a null key are not loaded, but their snapshot date is still processed."""
        if self.newest.receipt(load_id) is not None:
            return
        _create_if_not_exists(self.newest, batch_df.schema)
        _create_if_not_exists(self.late, batch_df.schema)
        rule = SatelliteRule(self.key, snapshot=True, control=self.control)
        date_col = col(self.day).cast("string")
        incoming = Checkpoint(batch_df, days=collect_set(date_col))
        last_applied_date = self.newest.read().agg(F.max(date_col)).first()[0] or ""
        if any(date < last_applied_date for date in incoming.measures["days"]):
            late_df = incoming.rows.where(date_col < last_applied_date)
            self.late.append(
                anti_join(
                    late_df, self.late.read(), [self.control.record_id], unique=True
                ),
                load_id,
            )

        snapshot_df = None
        for date in sorted(
            date for date in incoming.measures["days"] if date >= last_applied_date
        ):
            snapshot_df = incoming.rows.where(col(self.day) == date)
            if date == last_applied_date:
                snapshot_df = get_latest_rows(
                    snapshot_df.unionByName(self.newest.read()),
                    [self.key],
                    [self.control.record_id],
                )
                self._undo(date, f"{load_id}/undo")
            valid_df = snapshot_df.dropna(subset=self.key)
            closing_values = {self.closed_on: lit(date).cast("date")}
            counts = merge_satellite(
                self.satellite, valid_df, rule, f"{load_id}/{date}", **closing_values
            )
            log.info("snapshot of %s: %s", date, counts)
        # Commit the latest snapshot last, so that a retry before this point repeats exactly the same steps.
        if snapshot_df is not None:
            self.newest.replace(snapshot_df, load_id)
        self.newest.purge()
        self.satellite.purge()

    def _undo(self, date: str, load_id: str) -> None:
        was_inserted, was_closed = (
            col(name).eqNullSafe(date) for name in (self.day, self.closed_on)
        )
        flag = self.control.flag
        affected_df = (
            self.satellite.read_where(flag, 1)
            .union(self.satellite.read_where(flag, 0))
            .where(was_inserted | was_closed)
        )
        partitions = affected_df.agg(collect_set(PARTITION_COLUMN)).first()[0]
        open_values = {flag: 1, self.closed_on: None}
        reopen_exprs = {
            name: when(was_closed, value).otherwise(col(name))
            for name, value in open_values.items()
        }
        restored_df = (
            self.satellite.read_parts(partitions)
            .where(~was_inserted)
            .withColumns(reopen_exprs)
        )
        self.satellite.replace_parts(partitions, restored_df, load_id)


@dataclass(frozen=True)
class OrderedSatelliteLoad:
    """Versions a satellite from changes that arrive in record order, quarantining late-arriving changes.

    A change goes to ``stale`` if its key already has a change with a later ``changed`` timestamp, or a current
    version from a later record. Every other checksum change creates a version, even if a batch has several for
    one key. The current row tracks its key's latest timestamp in ``LATEST_CHANGE_COLUMN``, since a no-op change
    still advances it.
    """

    satellite: StoredTable
    stale: StoredTable
    key: str
    changed: str
    control: ControlColumns = CONTROL

    def create_tables(self, changes_df: DataFrame) -> None:
        """Create any missing tables for batches with the schema of ``changes_df``."""
        versions_df = changes_df.withColumns(
            {self.control.flag: lit(1), LATEST_CHANGE_COLUMN: col(self.changed)}
        )
        _create_if_not_exists(self.stale, changes_df.schema)
        _create_if_not_exists(self.satellite, versions_df.schema)

    def __call__(self, batch_df: DataFrame, load_id: str) -> None:
        if self.satellite.receipt(load_id) is not None:
            return
        satellite = self.satellite.partitioned_by([self.control.flag, self.changed])
        incoming = Checkpoint(
            batch_df, count=count("*"), first_record=F.min(self.control.record_id)
        )
        batch_keys_df = incoming.rows.select(
            self.key, lit(1).alias(self.control.flag)
        ).distinct()

        def join_batch_keys(df: DataFrame, how: str) -> DataFrame:
            return join_key_table(
                df,
                batch_keys_df,
                incoming.measures["count"],
                batch_keys_df.columns,
                how,
            )

        matched_df = join_batch_keys(
            satellite.read_where(self.control.flag, 1), "left_semi"
        )
        current = Checkpoint(matched_df, parts=collect_set(PARTITION_COLUMN))
        classified_df = materialize(
            self._judge(current.rows.drop(PARTITION_COLUMN), incoming.rows)
        )
        partitions = current.measures["parts"]

        # Commit the satellite last, so that a retry before that commit classifies the batch identically.
        stale_df = classified_df.where("_stale").select(*batch_df.columns)
        self.stale.append(
            self._not_yet_stored(stale_df, incoming.measures["first_record"]), load_id
        )
        versions_df = classified_df.where("_version").select(*satellite.schema.names)
        satellite.replace_parts(
            partitions,
            versions_df.unionByName(
                join_batch_keys(satellite.read_parts(partitions), "left_anti")
            ),
            load_id,
        )
        satellite.purge()

    def _not_yet_stored(
        self, changes_df: DataFrame, min_record_id: int | None
    ) -> DataFrame:
        """Drop records already stored by earlier batches. Parquet statistics let the scan skip files of older records."""
        record_id = self.control.record_id
        existing_ids_df = (
            self.stale.read()
            .select(record_id)
            .union(self.satellite.read().select(record_id))
        )
        return anti_join(
            changes_df,
            existing_ids_df.where(col(record_id) >= min_record_id),
            [record_id],
            unique=True,
        )

    def _judge(self, current_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Order each key's changes after its current row, and flag stale changes and versions."""
        checksum = self.control.checksum
        record_id = self.control.record_id
        current_df = current_df.drop(self.control.flag).withColumn(
            "_arrived", lit(False)
        )
        incoming_df = batch_df.withColumns(
            {LATEST_CHANGE_COLUMN: col(self.changed), "_arrived": lit(True)}
        )
        order_by = ["_arrived", record_id]
        is_version = col("_version")
        sort_key = struct(*order_by)
        is_stale = (col(LATEST_CHANGE_COLUMN) < col("_newest_yet")) | (
            col(record_id) < col("_last_record")
        )
        return (
            KeyedRows.of(current_df.unionByName(incoming_df), [self.key], order_by)
            .without_copies()
            .scan(
                _newest_yet=RunningMax(LATEST_CHANGE_COLUMN),
                _last_record=RunningMax(record_id),
            )
            .with_columns({"_stale": is_stale})
            .scan(apart="_stale", _before=Lag(checksum))
            .with_columns(
                {"_version": ~col("_stale") & is_distinct(checksum, "_before")}
            )
            .with_totals(
                _newest=F.max(LATEST_CHANGE_COLUMN),
                _last=F.max(when(is_version, sort_key)),
            )
            .rows()
            .where(is_version | col("_stale"))
            .withColumns(
                {
                    self.control.flag: as_flag(sort_key == col("_last")),
                    LATEST_CHANGE_COLUMN: col("_newest"),
                }
            )
            .select(*self.satellite.schema.names, "_stale", "_version")
        )


@dataclass(frozen=True)
class RunningTotals:
    """Maintains per-group aggregates in ``totals`` over the deduplicated records of a stream.

    ``counts`` maps output names to conditions to count, and ``maxima`` to columns to take the maximum of.
    Processed record IDs are stored in ``seen``. A batch is deduplicated only against its own ID range, so as long
    as IDs mostly increase, Parquet statistics let the scan skip nearly all of that table.
    """

    totals: StoredTable
    seen: StoredTable
    group: Sequence[str]
    counts: Mapping[str, Column]
    maxima: Mapping[str, str]
    control: ControlColumns = CONTROL

    def create_tables(self, records_df: DataFrame) -> None:
        """Create any missing tables for batches with the schema of ``records_df``."""
        _create_if_not_exists(self.totals, self._totals_of(records_df).schema)
        _create_if_not_exists(self.seen, records_df.schema)

    def __call__(self, batch_df: DataFrame, load_id: str) -> None:
        record_id = self.control.record_id
        min_id, max_id = batch_df.agg(F.min(record_id), F.max(record_id)).first()
        seen_df = self.seen.read().where(col(record_id).between(min_id, max_id))
        self.seen.append(
            anti_join(batch_df.distinct(), seen_df, [record_id], unique=True), load_id
        )

        partial_totals_df = self.totals.read().unionByName(
            self._totals_of(self.seen.written_by(load_id))
        )
        agg_exprs = [F.sum(name).alias(name) for name in self.counts] + [
            F.max(name).alias(name) for name in self.maxima
        ]
        self.totals.replace(
            partial_totals_df.groupBy(*self.group).agg(*agg_exprs), load_id
        )
        self.totals.purge()

    def _totals_of(self, records_df: DataFrame) -> DataFrame:
        return records_df.groupBy(*self.group).agg(
            *[
                count_if(condition).alias(name)
                for name, condition in self.counts.items()
            ],
            *[F.max(column).alias(name) for name, column in self.maxima.items()],
        )


def _create_if_not_exists(table: StoredTable, schema: StructType) -> None:
    if not table.exists():
        table.create(schema)
