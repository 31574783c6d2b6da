"""Split documents into contiguous shards of near-equal size using global prefix sums of their byte sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from strongroom.llm.frames import temp_column_name
from strongroom.llm.prefix_sums import with_prefix_sums

RECORD_OVERHEAD_BYTES = 8


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of the text (0 if null) plus a fixed per-record overhead."""
    return zeroifnull(octet_length(text)).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and ``slot``, the row's consecutive zero-based index within its shard.

    Rows are sorted by ``order_by`` and split at equal intervals of cumulative size. Each row goes to the shard that
    contains its midpoint, so no shard deviates from the target size by more than the largest row. ``size`` defaults
    to the ``record_size`` of ``text``. The default order is by ``doc_id`` (nulls first), then by the text's hash.

    Every row gets a unique slot, including duplicates. A null or non-positive size is treated as 1. A text larger
    than a shard is not split, so the shards it spans may be empty. Existing columns with these three names are
    overwritten, and empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = record_size(col("text")) if size is None else size
    order_by = order_by or [col("doc_id"), xxhash64("text")]
    offset_col, rank_col, shard_col, min_rank_col = (
        temp_column_name() for _ in range(4)
    )
    sized_df = docs.withColumn("size", greatest(size.cast("long"), lit(1)))
    offsets_df, totals = with_prefix_sums(
        sized_df, order_by, {offset_col: col("size"), rank_col: lit(1)}
    )

    # Use a decimal because the byte offset times the shard count can overflow 64 bits.
    doubled_midpoint = (2 * col(offset_col) + col("size")).cast("decimal(20,0)")
    shard_index = call_function(
        "div", doubled_midpoint * num_shards, lit(2 * max(totals[offset_col], 1))
    )
    sharded_df = offsets_df.withColumn(shard_col, shard_index.cast("int"))
    min_ranks_df = sharded_df.groupBy(shard_col).agg(
        F.min(rank_col).alias(min_rank_col)
    )
    return (
        sharded_df.join(broadcast(min_ranks_df), shard_col)
        .withColumns(
            {"shard": col(shard_col), "slot": col(rank_col) - col(min_rank_col)}
        )
        .drop(offset_col, rank_col, shard_col, min_rank_col)
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write ``docs`` as Parquet to a new directory, partitioned by shard and sorted by slot within each file.

    Shards are contiguous, so the write needs no extra shuffle, and a large shard is written by multiple tasks.
    """
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
