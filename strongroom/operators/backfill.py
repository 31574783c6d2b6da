"""Backfill satellite history from a change log in a single pass instead of replaying each load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from strongroom.control import CONTROL, ControlColumns
from strongroom.functions.columns import as_flag, is_distinct
from strongroom.functions.hashing import checksum
from strongroom.operators.joins import lookup_join
from strongroom.operators.keyed import Lead, KeyedRows, Lag, RunningCount
from strongroom.sources.scratch import materialize


def split_versions(
    changes: KeyedRows,
    payloads: Mapping[str, Sequence[str]],
    is_open: Column | bool = True,
    control: ControlColumns = CONTROL,
) -> dict[str, DataFrame]:
    """Build one satellite per entry in ``payloads``, containing only the rows where that payload changes.

    Columns outside all payloads are included in every satellite. A key's latest version is flagged as current
    if any of its rows satisfies ``is_open``. All satellites read the materialized result of a single shuffle.
    """
    schema_df = changes.ordinary
    payload_cols = {name for payload in payloads.values() for name in payload}
    common_cols = [
        name
        for name in schema_df.columns
        if name not in payload_cols | {control.checksum, control.flag}
    ]
    checksums = struct(
        *[
            checksum(schema_df, payload).alias(name)
            for name, payload in payloads.items()
        ]
    )
    is_version = {
        name: is_distinct(col("_checksums")[name], col("_before")[name])
        for name in payloads
    }
    last_version_cols = {name: f"_last{i}" for i, name in enumerate(payloads)}
    sort_key = struct(*changes.order)

    versions_df = materialize(
        changes.with_columns({"_checksums": checksums})
        .scan(_before=Lag("_checksums"))
        .with_totals(
            _open=bool_or(lit(is_open)),
            **{
                last_version_cols[name]: F.max(when(is_version[name], sort_key))
                for name in payloads
            },
        )
        .rows()
        .where(is_distinct("_checksums", "_before"))
    )
    return {
        name: versions_df.where(is_version[name]).select(
            *common_cols,
            col("_checksums")[name].alias(control.checksum),
            as_flag(col("_open") & (sort_key == col(last_version_cols[name]))).alias(
                control.flag
            ),
            *payload,
        )
        for name, payload in payloads.items()
    }


def derive_lifecycle_events(
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    is_deleted: Column,
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Return each key's ``created``, ``deleted`` and ``restored`` events, flagging the latest ``event`` as current."""
    deleted = col("_deleted")
    event = (
        when(deleted, "deleted")
        .when(col("_times_present") == 1, "created")
        .otherwise("restored")
    )
    sort_key = struct(*order_by)
    return (
        KeyedRows.of(
            changes.dropna(subset=key).select(
                key, *order_by, is_deleted.alias("_deleted")
            ),
            [key],
            order_by,
        )
        .without_copies()
        .scan(_before=Lag(deleted), _times_present=RunningCount(~deleted))
        .where(is_distinct(deleted, "_before"))
        .with_totals(_last=F.max(sort_key))
        .rows()
        .select(
            key,
            *order_by,
            event.alias("event"),
            as_flag(sort_key == col("_last")).alias(control.flag),
        )
    )


@dataclass(frozen=True)
class ChangeHistory:
    """A change history ordered by event time, with support for late-arriving changes.

    The first ``order`` column is the event time. Changes that repeat the previous state are retained with
    ``is_version`` set to false, because a late change inserted before one can turn it into a version.
    """

    key: str
    order: Sequence[str]
    attributes: Sequence[str]
    control: ControlColumns = CONTROL

    def build(self, changes: DataFrame) -> DataFrame:
        """Deduplicate changes and add ``is_version``, ``valid_to`` for versions, and a current flag."""
        state = struct(*self.attributes)
        is_version = col("is_version")
        valid_to = col("valid_to")
        return (
            KeyedRows.of(changes, [self.key], self.order)
            .without_copies()
            .scan(_before=Lag(state))
            .transform(
                lambda df: df.withColumn(
                    "is_version", is_distinct(state, "_before")
                ).drop("_before")
            )
            .scan(
                apart="is_version", valid_to=Lead(when(is_version, col(self.order[0])))
            )
            .rows()
            .withColumn(self.control.flag, as_flag(is_version & valid_to.isNull()))
        )

    def merge(self, history_df: DataFrame, late_df: DataFrame) -> DataFrame:
        """Merge late-arriving changes as if they had arrived in order, rebuilding only the affected keys."""
        affected_keys_df = late_df.select(self.key).distinct()
        affected_df = lookup_join(
            history_df, affected_keys_df, [self.key], "left_semi"
        ).select(*late_df.columns)
        unaffected_df = lookup_join(
            history_df, affected_keys_df, [self.key], "left_anti"
        )
        return unaffected_df.unionByName(
            self.build(materialize(affected_df.unionByName(late_df)))
        )
