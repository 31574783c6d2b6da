"""Global running totals, computed without moving all rows into a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, spark_partition_id

from strongroom.llm.frames import temp_column_name, stored
from strongroom.llm.tasks import lengths_to_offsets, prepare_executors
from strongroom.session import get_shuffle_partitions


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum column per entry in ``amounts``, ordered by ``order_by``; also return the totals.

    Rows are range-partitioned and summed within each partition. The per-partition totals then determine each
    partition's offset. Range boundaries are sampled, so the partitioned data is checkpointed before it is read twice.
    """
    spark = df.sparkSession
    prepare_executors(spark)
    running_sum_udf = arrow_udf(_running_sums, "long").asNondeterministic()
    partition_col = temp_column_name()
    offset_cols = {name: temp_column_name() for name in amounts}
    sorted_df = df.repartitionByRange(
        get_shuffle_partitions(spark), *order_by
    ).sortWithinPartitions(*order_by)
    local_sums = {
        name: running_sum_udf(amount.cast("long")) for name, amount in amounts.items()
    }
    local_sums_df = stored(
        sorted_df.withColumns({**local_sums, partition_col: spark_partition_id()})
    ).rows

    totals_df = local_sums_df.groupBy(partition_col).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    totals = totals_df.toArrow().sort_by(partition_col)
    offsets = {name: lengths_to_offsets(totals[name].to_numpy()) for name in amounts}
    offsets_df = spark.createDataFrame(
        pa.table(
            {
                partition_col: totals[partition_col],
                **{offset_cols[n]: offsets[n][:-1] for n in amounts},
            }
        )
    )
    result_df = local_sums_df.join(broadcast(offsets_df), partition_col).withColumns(
        {n: col(n) + col(offset_cols[n]) for n in amounts}
    )
    return result_df.drop(partition_col, *offset_cols.values()), {
        name: int(offsets[name][-1]) for name in amounts
    }


def _running_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    running_total = np.int64(0)
    for amounts in batches:
        sums = running_total + lengths_to_offsets(amounts.to_numpy())
        running_total = sums[-1]
        yield pa.array(sums[:-1])
