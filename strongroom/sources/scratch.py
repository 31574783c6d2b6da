"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from strongroom.errors import StrongroomError
from strongroom.functions.columns import alias_columns
from strongroom.sources.files import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder of this machine.
    """
    shared_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_path:
        if spark.conf.get("spark.master").partition("[")[0] != "local":
            raise StrongroomError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_path = _get_local_temp_folder()
    return Folder(spark, shared_path)


def new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a uniquely named scratch folder under the shared folder."""
    return ManagedFolder(get_shared_folder(spark), label)


@cache
def _get_local_temp_folder() -> str:
    return "file://" + tempfile.mkdtemp(prefix="strongroom-")


class Checkpoint:
    """A DataFrame materialized to the shared folder, which truncates its lineage.

    Parquet is used instead of ``DataFrame.checkpoint`` so that downstream steps can prune columns and plan
    joins from accurate sizes. ``rows`` reads the checkpoint, and ``measures`` holds the values of the
    aggregates in ``metrics``, observed during the write. The files are deleted when the application exits,
    or earlier on ``release`` or at the end of a ``scratch_scope``.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        spark = df.sparkSession
        observation = Observation()
        if metrics:
            df = df.observe(observation, *alias_columns(metrics))
        self._folder = new_scratch_folder(spark, "checkpoint")
        df.write.parquet(self._folder.path)
        self._folder.remove_at_exit()
        if (scope := _scope.get()) is not None:
            scope.callback(self.release)
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)
        self.measures = observation.get if metrics else {}

    def release(self) -> None:
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that several downstream steps can reuse it."""
    return Checkpoint(df).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the checkpoints this thread created in the block. Write any dependent results before then."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
