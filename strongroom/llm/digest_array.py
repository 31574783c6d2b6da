"""A large, read-only, memory-mapped lookup table of sorted 64-bit digests and their full string keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    transform,
    xxhash64,
    zeroifnull,
)

from strongroom.llm.tasks import lengths_to_offsets, prepare_executors
from strongroom.sources.scratch import new_scratch_folder

# Per-entry overhead in addition to the key: a digest, an offset and a flag.
_ENTRY_BYTES = 13


@dataclass(frozen=True)
class DigestArray:
    """A string-to-boolean lookup table. All tasks on an executor share one copy through the page cache."""

    file_names: list[str]
    # Number of hash buckets. Each file holds one value of digest % modulus; empty buckets have no file.
    modulus: int
    digest: Callable[[Column], Column]

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        max_bytes: int = 16 << 30,
        file_bytes: int = 64 << 20,
        digest: Callable[[Column], Column] = xxhash64,
    ) -> DigestArray:
        """Distribute ``entries``, each with a unique ``key`` and a ``flag``, to the executors.

        Tasks write sorted files of about ``file_bytes`` to the shared folder, so no entries are collected to the driver.
        Every executor stores all files on local disk, so a total size above ``max_bytes`` raises ``ValueError``.
        """
        spark = entries.sparkSession
        prepare_executors(spark)
        total_bytes = entries.agg(
            zeroifnull(F.sum(octet_length("key") + _ENTRY_BYTES))
        ).first()[0]
        if total_bytes > max_bytes:
            raise ValueError(
                f"the entries take {total_bytes} bytes, more than the {max_bytes} allowed on each executor"
            )
        num_buckets = max(1, math.ceil(total_bytes / file_bytes))
        hashed_df = entries.select(digest(col("key")).alias("digest"), "key", "flag")
        bucketed_df = hashed_df.withColumn(
            "remainder", pmod("digest", lit(num_buckets))
        )
        serialized_df = bucketed_df.groupBy("remainder").applyInArrow(
            _serialize_entries, "content binary"
        )
        folder = new_scratch_folder(spark, "digests")
        # The text writer copies bytes verbatim, and each Arrow stream ends before the newline that the writer appends.
        serialized_df.select(col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(folder.path, "none")
        folder.remove_at_exit()
        file_names = [name for name in folder.names() if name.startswith("part-")]
        for name in file_names:
            spark.sparkContext.addFile((folder / name).uri)
        return cls(file_names, num_buckets, digest)

    def found(self, keys: Column) -> Column:
        """Look up an array of strings and return the matching entries as structs of ``key`` and ``flag``."""
        file_names = self.file_names
        num_buckets = self.modulus
        digest = self.digest

        @arrow_udf("array<struct<key: string, flag: boolean>>")
        def lookup_entries(lookup_keys: pa.Array, digests: pa.Array) -> pa.Array:
            offsets = lengths_to_offsets(
                lookup_keys.value_lengths().fill_null(0).to_numpy()
            )
            lookup_keys = lookup_keys.flatten()
            digests = digests.flatten().to_numpy()
            flags = np.full(len(digests), -1, np.int8)
            bucket_ids = digests % num_buckets
            for bucket in _memory_map_entries(file_names):
                probe_indices = np.flatnonzero(
                    bucket_ids == bucket["digest"][0].as_py() % num_buckets
                )
                flags[probe_indices] = _probe(
                    bucket, lookup_keys.take(probe_indices), digests[probe_indices]
                )
            hits = np.flatnonzero(flags >= 0)
            entries = pa.StructArray.from_arrays(
                [lookup_keys.take(hits), pa.array(flags[hits] > 0)], ["key", "flag"]
            )
            return pa.ListArray.from_arrays(np.searchsorted(hits, offsets), entries)

        # Spark would inline a deterministic UDF into a downstream filter, and cannot evaluate copies containing lambdas.
        return lookup_entries.asNondeterministic()(
            keys, transform(keys, lambda key: digest(key))
        )


def _serialize_entries(entries: pa.Table) -> pa.Table:
    """Serialise the entries, sorted by digest, to a single-batch Arrow IPC stream and return its bytes as one row."""
    (batch,) = (
        entries.select(["digest", "key", "flag"])
        .sort_by("digest")
        .combine_chunks()
        .to_batches()
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _memory_map_entries(file_names: list[str]) -> Iterator[pa.RecordBatch]:
    """Yield each non-empty file's memory-mapped entries. Spark's first task writes a file even if it has no rows."""
    for name in file_names:
        with pa.memory_map(SparkFiles.get(name)) as file:
            if file.size():
                yield pa.ipc.open_stream(file).read_next_batch()


def _probe(entries: pa.RecordBatch, keys: pa.Array, digests: np.ndarray) -> np.ndarray:
    """Return each key's flag, or -1 if it is absent. Hash collisions are resolved by comparing the full keys."""
    sorted_digests = entries["digest"].to_numpy()
    flags = np.full(len(digests), -1, np.int8)
    positions = np.searchsorted(sorted_digests, digests, "left")
    ends = np.searchsorted(sorted_digests, digests, "right")
    while len(pending := np.flatnonzero(positions < ends)):
        is_match = pc.equal(
            entries["key"].take(positions[pending]), keys.take(pending)
        ).to_numpy(zero_copy_only=False)
        flags[pending[is_match]] = (
            entries["flag"]
            .take(positions[pending[is_match]])
            .to_numpy(zero_copy_only=False)
        )
        positions[pending] += 1
    return flags
