"""Run loads on streaming micro-batches, and replay stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from strongroom.sources.scratch import new_scratch_folder, scratch_scope
from strongroom.sources.tables import StoredTable


def read_inbox(
    spark: SparkSession, inbox_path: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files under a folder. Move each delivery in as a whole folder to avoid partial reads."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox_path)
    )


@dataclass(frozen=True)
class StreamLoad:
    """A streaming load into the named ``tables``.

    ``prepare`` applies the row-level transformations, which become part of the streaming plan so that unused
    columns are pruned at the source. ``apply(batch_df, load_id)`` then writes each prepared micro-batch.
    """

    tables: Mapping[str, StoredTable]
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame, str], None]

    @property
    def table(self) -> StoredTable:
        """The target table of a single-table load."""
        (table,) = self.tables.values()
        return table

    def writer(self, stream_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a writer for the stream. The caller sets the trigger and starts it.

        On restart, Spark resumes from ``checkpoint_dir`` and may reprocess the last micro-batch. The batch keeps
        its ``load_id``, so tables that have already committed it skip the write.
        """

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope():
                self.apply(batch_df, f"{query_id or checkpoint_dir}/{batch_id}")

        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", checkpoint_dir)
        )

    def replay(self, source_df: DataFrame, order_col: str, deliveries: int = 3) -> None:
        """Replay existing data through the streaming load, for a backfill or a test run.

        The data is split by ``order_col`` into ``deliveries`` batches of roughly equal size, with equal values in
        the same batch. The query stops after each batch and resumes from its checkpoint for the next.
        """
        spark = source_df.sparkSession
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        bounds = (
            source_df.agg(
                percentile_approx(order_col, quantiles, accuracy=100)
            ).first()[0]
            or []
        )
        delivery = format_string(
            "%06d",
            sum(((col(order_col) > bound).cast("int") for bound in bounds), lit(0)),
        )

        staging = new_scratch_folder(spark, "outbox")
        work_dir = new_scratch_folder(spark, "stream")
        source_df.withColumn("delivery", delivery).write.partitionBy(
            "delivery"
        ).parquet(staging.path)
        for name in staging.names():
            if name.startswith("delivery="):
                staging.hand_over(
                    name, work_dir / "inbox" / name.removeprefix("delivery=")
                )
                stream_df = read_inbox(
                    spark, (work_dir / "inbox").path, source_df.schema
                )
                self.writer(stream_df, (work_dir / "progress").path).trigger(
                    availableNow=True
                ).start().awaitTermination()
        staging.remove()
        work_dir.remove()
