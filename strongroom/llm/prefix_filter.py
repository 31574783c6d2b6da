"""Prefix filtering for an exact set similarity join across groups, at a cost that is not quadratic in group size.

Applies the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), considering only shingles that occur in more than one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    posexplode,
    size,
    sort_array,
    struct,
)

from strongroom.llm.frames import salted_join, stored
from strongroom.operators.joins import many_to_many_join
from strongroom.operators.skew import HotKeys

_PROFILE_COLUMNS = ["shingle", "group", "size", "reach"]


def find_cross_group_candidates(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate id pairs (``low``, ``high``) covering all cross-group sets at least ``threshold_pct`` similar.

    ``sets_df`` is a checkpointed DataFrame of ``doc_id``, ``group``, ``size`` and ``hashes``. Prefix rows with the
    same ``_PROFILE_COLUMNS`` are equivalent under the filters, so they are deduplicated into one profile, and only
    matching profiles are expanded back to documents. A shingle can have very many profiles and a profile very many
    documents, so all three joins are salted on both sides to handle skew.
    """
    prefixes = stored(_build_prefixes(sets_df, threshold_pct)).rows
    rename_map = {
        name: f"other_{name}" for name in prefixes.columns if name != "shingle"
    }
    profiles = stored(prefixes.select(_PROFILE_COLUMNS).distinct()).rows
    index_profiles = profiles.where(
        (100 + threshold_pct) * col("reach") >= 2 * threshold_pct * col("size")
    )
    is_candidate = (
        (col("group") != col("other_group"))
        & (col("size") <= col("other_size"))
        & (
            (100 + threshold_pct) * least("reach", "other_reach")
            >= threshold_pct * (col("size") + col("other_size"))
        )
    )
    matches = stored(
        many_to_many_join(
            index_profiles, profiles.withColumnsRenamed(rename_map), ["shingle"]
        ).where(is_candidate)
    ).rows
    other_profile_cols = [rename_map.get(name, name) for name in _PROFILE_COLUMNS]
    left_expanded = stored(
        many_to_many_join(matches, prefixes, _PROFILE_COLUMNS).select(
            "doc_id", *other_profile_cols
        )
    ).rows
    return (
        many_to_many_join(
            left_expanded, prefixes.withColumnsRenamed(rename_map), other_profile_cols
        )
        .select(
            least("doc_id", "other_doc_id").alias("low"),
            greatest("doc_id", "other_doc_id").alias("high"),
        )
        .distinct()
    )


def _build_prefixes(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix: its rarest shingles, one per row.

    The prefix always includes the rarest shingle shared with any similar set in another group. ``reach`` is the upper
    bound on the overlap if this is the rarest shared shingle: it counts the shingle and all more frequent ones.
    """
    doc_shingles = sets_df.select(
        "doc_id", "group", "size", explode("hashes").alias("shingle")
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        count("*").alias("frequency"),
        (F.min("group") != F.max("group")).alias("spans_groups"),
    )
    cross_group_shingles = stored(
        shingle_stats.where("spans_groups").drop("spans_groups")
    ).rows
    shingles_by_frequency = sort_array(
        collect_list(struct("frequency", "shingle")), asc=False
    )["shingle"]
    return (
        salted_join(
            doc_shingles,
            cross_group_shingles,
            HotKeys.find(doc_shingles, ["shingle"]),
            "doc_id",
        )
        .groupBy("doc_id", "group", "size")
        .agg(shingles_by_frequency.alias("hashes"))
        .where(100 * size("hashes").cast("long") >= threshold_pct * col("size"))
        .withColumn("least", ceil(threshold_pct * col("size") / 100).cast("int"))
        .select(
            "*",
            posexplode(F.slice("hashes", col("least"), size("hashes"))).alias(
                "further", "shingle"
            ),
        )
        .withColumn("reach", (col("least") + col("further")).cast("long"))
        .select("doc_id", *_PROFILE_COLUMNS)
    )
