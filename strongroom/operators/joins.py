"""Skew-tolerant joins for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from strongroom.errors import SchemaMismatchError
from strongroom.functions.columns import all_of
from strongroom.operators.keyed import KeyedRows, LastNonNull
from strongroom.operators.rows import union_all
from strongroom.operators.skew import HotKeys
from strongroom.session import estimate_input_bytes
from strongroom.sources.scratch import materialize

BROADCAST_SETTING = "spark.strongroom.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000
_PREFILTER_SIZE_RATIO = 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most a few rows per key. Null keys never match.

    Hot keys are salted: their rows are spread across buckets, and their lookup rows are replicated to each bucket.
    They are detected by counting the keys in ``df``. If ``df`` is expensive to compute, set ``like`` to a cheaper
    DataFrame with a similar key distribution, such as its source table. This only affects performance.
    """
    _require_same_types(df, lookup_df, keys)
    df, lookup_df, salt_cols = _salt_hot_keys(
        df, lookup_df, HotKeys.find(df if like is None else like, keys), "_salt"
    )
    aliases = {key: f"_lookup_{i}" for i, key in enumerate([*keys, *salt_cols])}
    join_condition = all_of(col(key) == col(alias) for key, alias in aliases.items())
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values(), *salt_cols
    )


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, returning all matching pairs and salting hot keys on either or both sides.

    Keys are counted on both sides, so materialize any input that is expensive to compute.
    """
    _require_same_types(left_df, right_df, keys)
    left_hot_keys, right_hot_keys = HotKeys.of_join(left_df, right_df, keys)
    left_df, right_df, left_salt_cols = _salt_hot_keys(
        left_df, right_df, left_hot_keys, "_left_salt"
    )
    right_df, left_df, right_salt_cols = _salt_hot_keys(
        right_df, left_df, right_hot_keys, "_right_salt"
    )
    return left_df.join(right_df, [*keys, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )


def join_key_table(
    df: DataFrame, keys_df: DataFrame, max_rows: int, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a stored table of keys and checksums known to have at most ``max_rows`` rows.

    Tables within ``spark.strongroom.broadcastRows`` are broadcast to avoid shuffling ``df``. Above that threshold
    both sides are shuffled, using ``many_to_many_join`` for inner joins and ``lookup_join`` otherwise.
    """
    if max_rows <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    ):
        return df.join(broadcast(keys_df), list(keys), how)
    return (
        many_to_many_join(df, materialize(keys_df), keys)
        if how == "inner"
        else lookup_join(df, keys_df, keys, how)
    )


def anti_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    *,
    unique: bool = False,
) -> DataFrame:
    """Return the rows of ``left_df`` with no matching key in ``right_df``, preserving duplicates and null keys.

    If ``right_df`` is much larger, it is prefiltered with a semi join. This avoids shuffling its keys when the
    keys of ``left_df`` are small enough to broadcast. Set ``unique`` if ``left_df`` has at most a few rows
    per key, so that it is evaluated only once.
    """
    right_keys_df = right_df.select(*keys).distinct()
    if unique:
        return left_df.join(right_keys_df, list(keys), "left_anti")
    if estimate_input_bytes(
        right_keys_df
    ) > _PREFILTER_SIZE_RATIO * estimate_input_bytes(left_df):
        right_keys_df = right_keys_df.join(
            left_df.select(*keys).distinct(), list(keys), "left_semi"
        )
    return lookup_join(left_df, right_keys_df, keys, "left_anti")


def as_of_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    order_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Enrich each fact with the attributes of its key's latest version at or before the fact's ``time_col``.

    ``order_by`` lists the version time column followed by tie-breakers. Facts with a null key, a null time or
    no matching version get null attributes. Facts and versions are unioned and sorted per key instead of
    joined, so the work is linear in the number of rows per key. See ``lookup_join`` for ``like``.
    """
    version_time_col, *tie_breakers = order_by
    attributes = [name for name in versions_df.columns if name not in (key, *order_by)]
    tagged_versions_df = versions_df.dropna(subset=[key, version_time_col]).select(
        key,
        lit(0).alias("_apart"),
        col(version_time_col).alias("_time"),
        lit(False).alias("_is_fact"),
        struct(*tie_breakers).alias("_tie"),
        struct(*attributes).alias("_version"),
    )
    # Facts with a null key never match a version, so salt them to avoid a single skewed partition.
    tagged_facts_df = facts_df.select(
        key,
        when(col(key).isNull(), F.hash(struct("*").cast("string")))
        .otherwise(0)
        .alias("_apart"),
        col(time_col).alias("_time"),
        lit(True).alias("_is_fact"),
        struct("*").alias("_fact"),
    )
    keys_df = (
        versions_df.select(key)
        .union((facts_df if like is None else like).select(key))
        .dropna()
    )
    # Use the input partition ID as the final sort key so a hot key can be split even between otherwise tied rows.
    timeline_df = union_all([tagged_versions_df, tagged_facts_df]).withColumn(
        "_origin", spark_partition_id()
    )
    return (
        KeyedRows.of(
            timeline_df,
            [key, "_apart"],
            ["_time", "_is_fact", "_tie", "_origin"],
            keys_df.withColumn("_apart", lit(0)),
        )
        .scan(_known=LastNonNull("_version"))
        .rows()
        .where("_is_fact")
        .select("_fact.*", "_known.*")
    )


def _salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``skewed_df`` and replicate the matching rows of ``other_df`` to every salt bucket.

    Returns both DataFrames and the salt column to join on, if any. Salts are assigned round-robin, which spreads
    even adjacent duplicates. Rows are first sorted by content hash so that a retried task assigns the same salts
    regardless of input order.
    """
    if not hot_keys:
        return skewed_df, other_df, []
    row_hash = when(hot_keys.is_hot, xxhash64(struct("*").cast("string")))
    row_index = monotonically_increasing_id() + spark_partition_id()
    skewed_df = (
        skewed_df.withColumn(salt_col, row_hash)
        .sortWithinPartitions(salt_col)
        .withColumn(salt_col, row_index % hot_keys.pieces)
    )
    return (
        skewed_df,
        other_df.withColumn(salt_col, explode(sequence(lit(0), hot_keys.pieces - 1))),
        [salt_col],
    )


def _require_same_types(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> None:
    """Validate that join key types match, since hot keys are identified by a type-dependent hash."""
    for key in keys:
        if (
            left_df.schema[key].dataType.simpleString()
            != right_df.schema[key].dataType.simpleString()
        ):
            raise SchemaMismatchError(
                f"the two sides of a join differ in the type of {key}"
            )
