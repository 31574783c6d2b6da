"""Utilities for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from importlib.resources import files
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from strongroom.sources.scratch import new_scratch_folder

CHUNK_BYTES = 2 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8_000_000

_prepared_app_ids: set[str] = set()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them.

    Also lowers the Arrow batch size unless the session already sets it. With Spark's default, a batch of documents
    and its copies can use hundreds of megabytes of off-heap memory per task.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
    sc = spark.sparkContext
    if sc.applicationId in _prepared_app_ids:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("strongroom", files("strongroom"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    sc.addPyFile(write_shared_file(spark, ".zip", zip_buffer.getvalue()))
    _prepared_app_ids.add(sc.applicationId)


def write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write ``content`` to a shared scratch file that is deleted on application exit, and return its URI."""
    folder = new_scratch_folder(spark, "files")
    name = f"strongroom-{uuid4().hex}{suffix}"
    folder.create_file(name, content)
    folder.remove_at_exit()
    return (folder / name).uri


def releasing_memory(
    step: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``step`` so that freed memory is returned to the OS after it has processed all of a task's batches.

    Spark reuses Python workers across tasks, and their allocators retain freed memory, so a worker would
    otherwise stay close to its peak memory usage.
    """

    @wraps(step)
    def wrapper(batches: Iterator) -> Iterator:
        yield from step(batches)
        _release_freed_memory()

    return wrapper


def _release_freed_memory() -> None:
    """Trim Arrow's memory pool and the C heap, which backs NumPy arrays. Trimming the heap requires glibc."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` to keep intermediate arrays small. Texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // chunk_bytes, prepend=-1))
    for start, count in zip(starts, np.diff(starts, append=len(texts)), strict=True):
        yield texts.slice(start, count)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), values
    )
