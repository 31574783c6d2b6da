"""Connected components of a document graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strongroom.llm.frames import stored
from strongroom.operators.graph import connected_components

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``doc_id`` to its ``root``, the smallest id in its component. Roots themselves are omitted.

    ``edges_df`` is a materialised edge list of two long columns. Each task first contracts a bounded partition of the
    edges to star graphs, so the distributed passes only have to merge components that span partitions.
    """
    num_partitions = max(1, math.ceil(edges_df.count() / links_per_task))
    star_edges_df = stored(
        edges_df.repartition(num_partitions).mapInArrow(
            _union_find, "doc_id long, root long"
        )
    ).rows
    return (
        star_edges_df
        if num_partitions == 1
        else connected_components(star_edges_df).toDF("doc_id", "root")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find: attach each edge's larger root to its smaller root, then compress paths."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    ids, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = ids[root] != ids
    yield pa.record_batch({"doc_id": ids[is_child], "root": ids[root][is_child]})
