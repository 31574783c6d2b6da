"""An exact edit-distance similarity join that avoids all-pairs comparison within a block.

If two texts are at most ``k`` edits apart and the shorter is split into ``k + 1`` segments, one segment appears
unchanged in the longer at a nearby position (Li et al., "Pass-Join", 2011). Each text is therefore indexed
by its segments, and probes the index for the segments that a shorter match could have.

Many texts can share a segment, such as a common first name with a placeholder birth date. The same property
holds for the remainders once the shared segment is removed, so oversized buckets are split repeatedly
until they are small. No matching pairs are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from strongroom.operators.joins import lookup_join, many_to_many_join
from strongroom.operators.rows import union_all
from strongroom.session import get_shuffle_partitions
from strongroom.sources.scratch import Checkpoint, materialize


def find_similar_rows(
    df: DataFrame, key: str, text: str, block: Sequence[str], max_edits: int
) -> DataFrame:
    """Return row pairs in the same ``block`` with texts within ``max_edits``, as ``key_a < key_b`` and ``distance``.

    Distances are computed only between distinct texts, and only matching texts are expanded into row pairs.
    """
    df = materialize(df.dropna(subset=[key, text, *block]).select(*block, text, key))
    duplicates_df = df.groupBy(*block, text).count().where(col("count") > 1)
    text_pairs_df = find_similar_texts(df, text, block, max_edits).unionByName(
        duplicates_df.select(
            *block,
            col(text).alias("text_a"),
            col(text).alias("text_b"),
            lit(0).alias("distance"),
        )
    )
    with_left_key_df = many_to_many_join(
        materialize(text_pairs_df),
        df.toDF(*block, "text_a", "_one"),
        [*block, "text_a"],
    )
    return (
        many_to_many_join(
            materialize(with_left_key_df),
            df.toDF(*block, "text_b", "_other"),
            [*block, "text_b"],
        )
        .where((col("distance") > 0) | (col("_one") < col("_other")))
        .select(
            least("_one", "_other").alias("key_a"),
            greatest("_one", "_other").alias("key_b"),
            "distance",
        )
    )


def find_similar_texts(
    df: DataFrame,
    text: str,
    block: Sequence[str],
    max_edits: int,
    max_bucket_size: int = 100,
) -> DataFrame:
    """Return distinct text pairs in the same ``block`` within ``max_edits``, as ``text_a < text_b`` and ``distance``.

    Buckets with more than ``max_bucket_size`` texts are split again. This threshold affects only performance.
    """
    texts_df = (
        df.dropna(subset=[*block, text])
        .select(*block, col(text).alias("_text"))
        .distinct()
    )
    # Comparison is expensive relative to the data size, so prevent Spark from coalescing these partitions by size.
    texts_df = texts_df.repartition(get_shuffle_partitions(df.sparkSession))
    index_df = _build_index_entries(texts_df, block, 0)
    probes_df = _build_index_entries(texts_df, block, max_edits)
    candidate_dfs = []
    while True:
        index_df = _split_buckets_by_segment(index_df, max_edits, may_shift=False)
        probes_df = _split_buckets_by_segment(probes_df, max_edits, may_shift=True)
        bucket_sizes_df = (
            index_df.where(col("_width") > max_edits).groupBy("_bucket").count()
        )
        oversized = Checkpoint(
            bucket_sizes_df.where(col("count") > max_bucket_size).select("_bucket"),
            buckets=count("*"),
        )
        if not oversized.measures["buckets"]:
            candidate_dfs.append(_meet(index_df, probes_df, block))
            break
        candidate_dfs.append(
            _meet(
                lookup_join(index_df, oversized.rows, ["_bucket"], "left_anti"),
                probes_df,
                block,
            )
        )
        index_df = materialize(
            lookup_join(index_df, oversized.rows, ["_bucket"], "left_semi")
        )
        probes_df = materialize(
            lookup_join(probes_df, oversized.rows, ["_bucket"], "left_semi").distinct()
        )

    distance = levenshtein("text_a", "text_b", max_edits)
    return (
        union_all(candidate_dfs)
        .withColumn("distance", distance)
        .where(col("distance") > 0)
        .distinct()
    )


def _build_index_entries(
    texts_df: DataFrame, block: Sequence[str], max_length_diff: int
) -> DataFrame:
    """Build one entry per text and ``_width``, the length of the indexed texts that the entry can match."""
    length = F.length("_text")
    widths = explode(sequence(greatest(length - max_length_diff, lit(0)), length))
    entries_df = texts_df.select(
        *block, "_text", col("_text").alias("_rest"), widths.alias("_width")
    )
    return entries_df.withColumn("_bucket", xxhash64(*block, "_width"))


def _split_buckets_by_segment(
    entries_df: DataFrame, max_edits: int, may_shift: bool
) -> DataFrame:
    """Assign each entry to one sub-bucket per segment and remove that segment from its ``_rest``.

    At least one unchanged segment has no more edits before it than segments before it, and likewise after it.
    This bounds the offsets that a probe must try for each segment.
    """
    segment = col("_piece")
    shift = col("_shift")
    start = col("_start")
    size = col("_size")
    remainder, width = col("_rest"), col("_width")
    segment_offsets = [
        struct(lit(index).alias("_piece"), lit(offset).alias("_shift"))
        for index in range(max_edits + 1)
        for offset in (range(-index, index + 1) if may_shift else [0])
    ]
    segment_start, segment_end = [
        (index * width / (max_edits + 1)).cast("int")
        for index in (segment, segment + 1)
    ]
    is_within_edit_limit = (
        F.abs(F.length(remainder) - width - shift) <= max_edits - segment
    )
    return (
        entries_df.select("*", inline(array(*segment_offsets)))
        .withColumns(
            {"_start": segment_start + shift, "_size": segment_end - segment_start}
        )
        .where(
            is_within_edit_limit & (start >= 0) & (start + size <= F.length(remainder))
        )
        .withColumns(
            {
                "_bucket": xxhash64(
                    "_bucket", segment, substr(remainder, start + 1, size)
                ),
                "_rest": concat(
                    left(remainder, start), substr(remainder, start + size + 1)
                ),
                "_width": width - size,
            }
        )
        .drop("_piece", "_shift", "_start", "_size")
    )


def _meet(filed: DataFrame, probes: DataFrame, block: Sequence[str]) -> DataFrame:
    join_keys = ["_bucket", *block]
    return (
        lookup_join(
            probes.select(*join_keys, "_text"),
            filed.select(*join_keys, col("_text").alias("_filed")),
            join_keys,
            "inner",
        )
        .where(col("_filed") != col("_text"))
        .select(
            *block,
            least("_filed", "_text").alias("text_a"),
            greatest("_filed", "_text").alias("text_b"),
        )
    )
