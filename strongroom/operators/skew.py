"""Detect hot keys, which have too many rows for a single task.

Adaptive query execution (AQE) is not sufficient here. It never splits a window or a join that reuses an
aggregate's partitioning, and it measures skew in compressed bytes, which greatly understates repetitive data.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
)

from strongroom.operators.rows import coalesce_to_cores
from strongroom.session import estimate_input_rows, get_shuffle_partitions

HOT_KEY_SETTING = "spark.strongroom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 200_000
_MIN_BUCKETS = 512
# Keep salted splits smaller than an average partition, so that a few can hash to one task without causing skew.
_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys``, stored as a map from key hash to number of salted splits."""

    keys: Sequence[str]
    pieces_by_hash: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, key_cols: Sequence[str]) -> HotKeys:
        """Eagerly detect hot keys using exact row counts. Null is treated as a regular key.

        A key is hot if it has over ``spark.strongroom.hotKeyRows`` rows and over twice the rows of an average
        hash bucket, with at least one bucket per shuffle partition. Counting by bucket first reads only the
        key columns and keeps the shuffle small. Both collected results are bounded by the number of buckets.
        Counting is skipped for inputs known to be too small to contain a hot key.
        """
        min_rows = _get_hot_key_threshold(df)
        if estimate_input_rows(df) <= min_rows:
            return cls(key_cols, {})
        num_tasks = get_shuffle_partitions(df.sparkSession)
        num_buckets = max(num_tasks, _MIN_BUCKETS)
        key_hash = xxhash64(*key_cols)
        bucket = pmod(key_hash, lit(num_buckets))

        bucket_sizes = dict(coalesce_to_cores(df).groupBy(bucket).count().collect())
        total_rows = sum(bucket_sizes.values())
        threshold = max(min_rows, 2 * total_rows // num_buckets)
        hot_buckets = [
            bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
        ]
        if not hot_buckets:
            return cls(key_cols, {})
        sizes = (
            df.where(bucket.isin(hot_buckets))
            .groupBy(key_hash)
            .count()
            .where(col("count") > threshold)
            .collect()
        )
        return cls(
            key_cols,
            {
                h: math.ceil(_SPLITS_PER_TASK * num_tasks * size / total_rows)
                for h, size in sizes
            },
        )

    @classmethod
    def of_join(
        cls, left: DataFrame, right: DataFrame, join_keys: Sequence[str]
    ) -> tuple[HotKeys, HotKeys]:
        """Compute split counts for both sides of an inner join. A key's cost combines its input and output rows.

        Only the most expensive keys are collected. Any other key costs less than an average task's workload.
        """
        min_rows = _get_hot_key_threshold(left)
        max_splits = _SPLITS_PER_TASK * get_shuffle_partitions(left.sparkSession)
        if (estimate_input_rows(left) + 1) * (
            estimate_input_rows(right) + 1
        ) <= min_rows:
            return cls(join_keys, {}), cls(join_keys, {})
        key_hash = xxhash64(*join_keys).alias("hash")
        is_left = col("is_left")
        hashes_df = left.select(key_hash, lit(True).alias("is_left")).union(
            right.select(key_hash, lit(False))
        )
        counts_df = hashes_df.groupBy("hash").agg(
            count_if(is_left).alias("left"), count_if(~is_left).alias("right")
        )
        cost = (col("left") + 1.0) * (col("right") + 1.0)
        hot_keys_df = (
            counts_df.select("*", cost.alias("work"))
            .where(col("work") > min_rows)
            .orderBy(desc("work"))
        )
        left_splits, right_splits = {}, {}
        for row in hot_keys_df.limit(max_splits).collect():
            num_splits = min(row.work / min_rows, max_splits)
            left_splits[row.hash] = math.ceil(
                min(
                    num_splits, math.sqrt(num_splits * (row.left + 1) / (row.right + 1))
                )
            )
            right_splits[row.hash] = math.ceil(num_splits / left_splits[row.hash])
        return cls(join_keys, left_splits), cls(join_keys, right_splits)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    @property
    def is_hot(self) -> Column:
        """True for rows with a hot key; never null."""
        return xxhash64(*self.keys).isin(list(self.pieces_by_hash))

    @property
    def pieces(self) -> Column:
        """Split count for a row's key (1 unless hot), rounded up to a power of two to keep the expression small."""
        hashes_by_power = defaultdict(list)
        for key_hash, num_splits in self.pieces_by_hash.items():
            hashes_by_power[1 << (num_splits - 1).bit_length()].append(key_hash)
        cases = [
            when(xxhash64(*self.keys).isin(hashes), power)
            for power, hashes in hashes_by_power.items()
        ]
        return coalesce(*cases, lit(1))


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
