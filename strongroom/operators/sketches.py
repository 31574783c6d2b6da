"""Approximate summaries of large tables. Each uses partial aggregation, so hot keys do not cause skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from strongroom.functions.columns import all_of, quoted
from strongroom.operators.rows import coalesce_to_cores

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A Bloom filter block is eight 64-bit words, and a key sets one bit in each.
# At 40 keys per block (1.6 bytes per key), the false positive rate is about 0.3%.
_BLOOM_WORD_COLUMNS = [f"word{i}" for i in range(8)]
_KEYS_PER_BLOCK = 40


def build_daily_key_sketches(
    df: DataFrame, date_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return the non-null ``row_count`` and a HyperLogLog ``sketch`` for each date and ``key_column``."""
    summaries = [
        struct(
            lit(name).alias("key_column"),
            count(name).alias("row_count"),
            # Hash first to support any data type, as well as empty strings, which the sketch would otherwise skip.
            hll_sketch_agg(
                when(col(name).isNotNull(), xxhash64(name)), _REGISTER_BITS
            ).alias("sketch"),
        )
        for name in key_cols
    ]
    daily_df = (
        coalesce_to_cores(df)
        .groupBy(date_col)
        .agg(array(*summaries).alias("_summaries"))
    )
    return daily_df.select(date_col, inline("_summaries"))


def estimate_running_key_counts(sketches_df: DataFrame, date_col: str) -> DataFrame:
    """Estimate distinct counts ``day_keys`` and ``keys_to_date`` from ``build_daily_key_sketches`` output."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("key_column").orderBy(date_col)
    )
    return sketches_df.withColumns(
        {
            "day_keys": hll_sketch_estimate("sketch"),
            "keys_to_date": hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")


def estimate_keys_between(
    sketches_df: DataFrame, date_col: str, start: date, end: date
) -> DataFrame:
    """Estimate the distinct ``keys`` in an inclusive date range from ``build_daily_key_sketches`` output."""
    key_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches_df.where(col(date_col).between(start, end))
        .groupBy("key_column")
        .agg(key_count.alias("keys"))
    )


def find_frequent_values(
    df: DataFrame, value_col: str, group_cols: Sequence[str], support: float
) -> DataFrame:
    """Return all values with a frequency of at least ``support`` in their group, and none below half of that.

    Frequency is the fraction of the group's non-null rows. Each value includes its ``estimated_rows`` and the
    group's exact ``column_rows``. A frequent-items sketch with ``20 / support`` counters has an error below
    ``support / 5``, so a cutoff of ``0.75 * support`` satisfies both bounds.
    """
    top_k = call_function(
        "approx_top_k",
        col(value_col),
        lit(math.ceil(2 / support)),
        lit(math.ceil(20 / support)),
    )
    return (
        coalesce_to_cores(df.dropna(subset=value_col))
        .groupBy(*group_cols)
        .agg(top_k.alias("_top"), count("*").alias("column_rows"))
        .select(
            *group_cols,
            inline("_top").alias(value_col, "estimated_rows"),
            "column_rows",
        )
        .where(col("estimated_rows") >= 0.75 * support * col("column_rows"))
    )


def estimate_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return each group's ``row_count`` and one column per quantile. Estimates are actual values from the group."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        coalesce_to_cores(df.dropna(subset=value_col))
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"), estimates.alias("_estimates"))
        .select(
            *group_cols,
            "row_count",
            *[col("_estimates")[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter from ``keys_df``, as a DataFrame with one row per block.

    This lets the filter be built, stored and probed in parallel without having to fit in one machine's memory.
    """
    num_blocks = max(math.ceil(keys_df.count() / _KEYS_PER_BLOCK), 1)
    block_index, masks = _bloom_address(keys_df.columns, num_blocks)
    return (
        keys_df.groupBy(block_index.alias("block"))
        .agg(
            *[
                bit_or(mask).alias(word)
                for word, mask in zip(_BLOOM_WORD_COLUMNS, masks)
            ]
        )
        .withColumn("blocks", lit(num_blocks).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame, key_cols: Sequence[str], bloom_df: DataFrame
) -> DataFrame:
    """Add ``maybe_known`` to rows with distinct keys. False positives are possible, but false negatives are not."""
    first_row = bloom_df.select("blocks").first()
    block_index, masks = _bloom_address(
        key_cols, first_row["blocks"] if first_row else 1
    )
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) != 0
        for word, mask in zip(_BLOOM_WORD_COLUMNS, masks)
    )
    joined_df = df.withColumn("block", block_index).join(bloom_df, "block", "left")
    return joined_df.select(
        *map(quoted, df.columns), all_bits_set.eqNullSafe(True).alias("maybe_known")
    )


def _bloom_address(
    key_cols: Sequence[str], num_blocks: int
) -> tuple[Column, list[Column]]:
    """Return a key's block index and one bit mask per word, each derived from six bits of a second hash."""
    position_hash = xxhash64(lit("bits"), *key_cols)
    one = lit(1).cast("long")
    masks = [
        call_function(
            "shiftleft",
            one,
            shiftright(position_hash, 6 * i).bitwiseAND(63).cast("int"),
        )
        for i in range(len(_BLOOM_WORD_COLUMNS))
    ]
    return pmod(xxhash64(*key_cols), lit(num_blocks)), masks
