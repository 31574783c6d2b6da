"""Exact k-nearest-neighbour search over binary codes using Hamming distance."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    explode,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    rpad,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from strongroom.llm.frames import stored
from strongroom.llm.multi_index import MultiIndex
from strongroom.llm.tasks import prepare_executors

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "neighbour_id": pa.int64(), "distance": pa.int32()}
)


def sign_code(vector: Column) -> Column:
    """Quantize a vector to one bit per element (1 if positive), padded to whole bytes. Null or empty gives null."""
    bits = transform(
        vector, lambda value: when((value > 0) & ~isnan(value), "1").otherwise("0")
    )
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    hex_bytes = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return when(size(vector) > 0, unhex(array_join(hex_bytes, "")))


def nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 1_000_000,
    block_queries: int = 100_000,
) -> DataFrame:
    """Return the ``k`` nearest items per ``query_id``: 1-based ``rank``, ``neighbour_id`` and Hamming ``distance``.

    Both inputs need a long ``id`` and a binary ``code``; other columns are ignored. Items are hash-partitioned into
    shards and queries into blocks of bounded size, keyed on id so that duplicate codes do not cause skew. Each task
    searches one shard for one block of queries, and the per-shard results are merged.

    Ties are broken by the smaller id, and a query that is also an item matches itself. Rows with a null id or code
    are dropped, duplicate ids keep their lowest code, and short codes are zero-padded. If there are fewer than ``k``
    items, all are returned. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = items.sparkSession
    prepare_executors(spark)
    item_set, query_set = (
        stored(_deduplicate_codes(df), width=F.max(length("code")))
        for df in (items, queries)
    )
    width = max(item_set.measures["width"] or 1, query_set.measures["width"] or 1)
    min_splits = math.ceil(math.sqrt(spark.sparkContext.defaultParallelism))
    num_shards = max(min_splits, math.ceil(item_set.measures["count"] / shard_rows))
    num_blocks = max(min_splits, math.ceil(query_set.measures["count"] / block_queries))

    def assign_grid_cells(
        df: DataFrame, hash_col: str, splits: int, copy_col: str, n: int
    ) -> DataFrame:
        cell = {
            hash_col: pmod(F.hash("id"), lit(splits)),
            copy_col: explode(sequence(lit(0), lit(n - 1))),
        }
        return df.withColumns({**cell, "code": rpad("code", lit(width), lit(b"\0"))})

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_shard(shard, block, k)
            if len(shard) and len(block)
            else _NEIGHBOUR_SCHEMA.empty_table()
        )

    # Each (shard, block) cell is compute-heavy for its size, so partitions must not be coalesced by size.
    shard_cells, block_cells = (
        df.repartition(2 * num_shards * num_blocks, "shard", "block").groupBy(
            "shard", "block"
        )
        for df in (
            assign_grid_cells(item_set.rows, "shard", num_shards, "block", num_blocks),
            assign_grid_cells(query_set.rows, "block", num_blocks, "shard", num_shards),
        )
    )
    hits = shard_cells.cogroup(block_cells).applyInArrow(
        search_cell, "query_id long, neighbour_id long, distance int"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    ).where(col("rank") <= k)


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    return (
        df.select(col("id").cast("long"), "code")
        .dropna()
        .groupBy("id")
        .agg(F.min("code").alias("code"))
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest items in ``shard`` for each query in ``block``.

    Duplicate query codes are searched once. Only the ``k`` smallest ids per item code are indexed, because the rest
    can never rank in the top ``k``.
    """
    shard = shard.sort_by("id")
    codes = _code_matrix(shard)
    _, code_ids = np.unique(codes, axis=0, return_inverse=True)
    code_order = np.argsort(code_ids, kind="stable")
    rank_in_code = np.arange(len(codes)) - np.searchsorted(
        code_ids[code_order], code_ids[code_order]
    )
    candidates = np.sort(code_order[rank_in_code < k])
    unique_queries, inverse = np.unique(
        _code_matrix(block), axis=0, return_inverse=True
    )
    distances, rows = MultiIndex(codes[candidates]).search(unique_queries, k)
    query_ids = np.repeat(block["id"].to_numpy(), rows.shape[1])
    neighbour_ids = shard["id"].to_numpy()[candidates[rows[inverse]]]
    return pa.table(
        [query_ids, neighbour_ids.ravel(), distances[inverse].ravel()],
        schema=_NEIGHBOUR_SCHEMA,
    )


def _code_matrix(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(
        len(table), -1
    )
