"""Spark session builders, input size estimation and concurrent job execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS = 8

_MAX_FOOTER_READS = 64
_MAX_LISTING_BYTES = 1 << 30

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Satellite loads write to a few partitions at once; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # Load counts arrive as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
}


def build_session(
    app_name: str = "strongroom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session tuned for tests and small datasets."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # On small datasets, planning and code generation dominate the run time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return build_session(settings={**local_settings, **(settings or {})})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total bytes the plan scans. Spark reports a very large value for sources of unknown size."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def estimate_input_rows(df: DataFrame) -> float:
    """Estimate the rows scanned from plan metadata or a few Parquet footers. Return infinity if unknown."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = 0
    for scan in map(scans.apply, range(scans.size())):
        if (max_rows := scan.maxRows()).isDefined():
            total += max_rows.get()
        elif (
            scan.nodeName() == "LogicalRelation"
            and scan.relation().toString() == "parquet"
        ):
            if scan.relation().sizeInBytes() > _MAX_LISTING_BYTES:
                return math.inf
            files = scan.relation().inputFiles()
            total += (
                sum(_read_parquet_row_count(df.sparkSession, file) for file in files)
                if len(files) <= _MAX_FOOTER_READS
                else math.inf
            )
        else:
            return math.inf
    return total


@lru_cache(maxsize=4096)
def _read_parquet_row_count(spark: SparkSession, parquet_file: str) -> int:
    def get_jvm_class(name: str):
        return getattr(spark._jvm, name)

    path = get_jvm_class("org.apache.hadoop.fs.Path")(
        get_jvm_class("java.net.URI")(parquet_file)
    )
    reader = get_jvm_class("org.apache.parquet.hadoop.ParquetFileReader").open(
        spark._jsc.hadoopConfiguration(), path
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = PARALLEL_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that small tables do not queue behind large ones.

    Calls are submitted and results returned in input order. On error, running calls finish,
    pending calls are cancelled, and the exception is re-raised.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
