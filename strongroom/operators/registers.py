"""Insert-only loading of Data Vault hubs and links (registers)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from strongroom.control import CONTROL, ControlColumns
from strongroom.functions.columns import as_flag
from strongroom.operators.alignment import ColumnMatchMode, align_to_schema
from strongroom.operators.joins import lookup_join, anti_join
from strongroom.operators.rows import get_earliest_rows


def get_register_inserts(
    target: DataFrame,
    source: DataFrame,
    key: str,
    system: int,
    *,
    source_key: str | None = None,
    by: ColumnMatchMode = "name",
    control: ControlColumns = CONTROL,
    unique: bool = False,
) -> DataFrame:
    """Return source rows whose key is not in the target for ``system``, aligned to the target schema.

    ``system`` only filters the target; it is neither applied as a source filter nor written to source rows.
    The source is not deduplicated: every row of a new key is inserted, and null keys are always inserted.
    Set ``unique`` for a cheaper plan if the source keys are known to be unique.
    """
    if system is None:
        raise ValueError(
            "a hub or link is loaded for one source system, but none was given"
        )
    source, join_key = align_to_schema(source, target.schema, key, source_key, by)
    existing_keys_df = target.where(col(control.system) == system).select(
        col(key).alias(join_key)
    )
    return anti_join(source, existing_keys_df, [join_key], unique=unique)


def load_hub(
    target: DataFrame, source: DataFrame, key: str, system: int, **options
) -> DataFrame:
    """Return the hub with new rows appended. ``options`` are passed to ``get_register_inserts``."""
    return target.unionByName(
        get_register_inserts(target, source, key, system, **options)
    )


def load_link(
    target: DataFrame, source: DataFrame, key: str, system: int, **options
) -> DataFrame:
    """Load a link like a hub, matching on the link's own key. Parent keys are copied without validation."""
    return load_hub(target, source, key, system, **options)


def load_same_as_link(
    target: DataFrame, source: DataFrame, key: str, system: int, **options
) -> DataFrame:
    """Load a same-as link. Pairs are stored as supplied, without matching, reversing or inferring any."""
    return load_hub(target, source, key, system, **options)


def get_inserts_per_system(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """The first record of every key that is new to its own source system.

    Unlike ``register_inserts`` this serves all systems at once and is safe to repeat. Rows that lack a
    key or a system are left out, since they could never be recognised again.
    """
    join_keys = [*keys, control.system]
    earliest_df = get_earliest_rows(
        source.dropna(subset=join_keys), join_keys, [control.record_id]
    )
    return anti_join(earliest_df, target, join_keys, unique=True)


def check_link_parents(
    target: DataFrame,
    source: DataFrame,
    key: str,
    system: int,
    hubs: Mapping[str, DataFrame],
    control: ControlColumns = CONTROL,
) -> DataFrame:
    """Check a link's referential integrity, adding an ``outcome`` and a ``missing_parents`` count to each source row.

    ``hubs`` maps each parent column to a single-column DataFrame of its hub's keys. A null parent key does not
    count as missing. The outcome is ``present`` if the link already has the key, ``held`` if the key is null or
    a parent is missing, and ``inserted`` otherwise.
    """
    existing_keys = {
        key: target.where(col(control.system) == system).select(key),
        **hubs,
    }
    joined_df = source
    for column, keys_df in existing_keys.items():
        lookup_df = (
            keys_df.toDF(column).distinct().withColumn(f"_has_{column}", lit(True))
        )
        joined_df = lookup_join(joined_df, lookup_df, [column], like=source)

    missing_count = sum(
        as_flag(col(parent).isNotNull() & col(f"_has_{parent}").isNull())
        for parent in hubs
    )
    outcome = (
        when(col(f"_has_{key}"), "present")
        .when(col(key).isNull() | (missing_count > 0), "held")
        .otherwise("inserted")
    )
    return joined_df.select(
        *source.columns,
        outcome.alias("outcome"),
        missing_count.alias("missing_parents"),
    )
