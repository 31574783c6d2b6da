"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from strongroom.operators.skew import HotKeys
from strongroom.sources.scratch import Checkpoint

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_SPACE = 1 << 40


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid4().int}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def stored(df: DataFrame, **metrics: Column) -> Checkpoint:
    """Checkpoint a DataFrame, recording its row ``count`` and cleaning up its upstream shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return Checkpoint(df, count=count("*"), **metrics)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, hot: HotKeys, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` on ``hot.keys`` to ``lookup_df`` (one row per key), replicating hot keys' lookup rows per salt value.

    The salt is a hash of ``salt_by``, which distinguishes rows within a key, so task retries are deterministic without a sort.
    """
    if not hot:
        return df.join(lookup_df, list(hot.keys), how)
    salt_col = temp_column_name()
    salted_df = df.withColumn(salt_col, pmod(F.hash(salt_by), hot.pieces))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), hot.pieces - 1))
    )
    return salted_df.join(replicated_df, [*hot.keys, salt_col], how).drop(salt_col)


def hash_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``key``, independently of row order and partitioning."""
    key_hash = pmod(xxhash64(key), lit(_SAMPLE_SPACE))
    # Pre-filter so that tasks do not each send ``limit`` rows to the final top-k step.
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.where(key_hash < int(fraction * _SAMPLE_SPACE))
        .orderBy(key_hash, key)
        .limit(limit)
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a binary ``label`` for at most ``limit`` ids, without shuffling the text.

    Null ids and labels other than 0 or 1 are ignored. An id with conflicting labels is labelled 1.
    """
    valid_labels_df = labels_df.select(
        "doc_id", col(label).cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    deduplicated_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    matched_df = stored(
        deduplicated_df.join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
    ).rows
    return docs_df.select("doc_id", "text").join(
        broadcast(hash_sample(matched_df, "doc_id", limit)), "doc_id"
    )


def flag_most_frequent(
    counts: DataFrame, limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Flag the rows with the highest ``count`` as ``frequent``, at most ``limit`` in each ``per`` group.

    The cutoff comes from a log-scale histogram with eight bins per doubling of the count, so the rows are never sorted,
    ties get the same flag, and the broadcast table has only a few hundred rows per group.
    """
    binned_df = counts.withColumn("step", floor(8 * log2("count")))
    cumulative_size = F.sum("size").over(Window.partitionBy(*per).orderBy(desc("step")))
    histogram_df = binned_df.groupBy(*per, "step").agg(count("*").alias("size"))
    bin_flags_df = histogram_df.select(
        *per, "step", (cumulative_size <= limit).alias("frequent")
    )
    return binned_df.join(broadcast(bin_flags_df), [*per, "step"]).drop("step")
