"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each text as the lowest values of one hash function over its shingles. Deduplicate identical shingle sets.
2. Build an inverted index on those values to count each pair's overlap. Oversized (``crowded``) posting lists are
   never self-joined: their members are paired only with one representative.
3. Estimate each pair's Jaccard similarity from the sketch of its union, and prune pairs far below the threshold.
4. Verify the remaining candidates on their full shingle sets and merge them into clusters.
5. Run an exact cross-cluster search for documents that might match only through oversized lists, so that step 2
   loses no recall.

A large duplicate cluster turns its digest, sketch values and representative into hot keys, so those joins are salted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from strongroom.functions.columns import quoted
from strongroom.llm.components import EDGES_PER_TASK, find_connected_components
from strongroom.llm.frames import salted_join, stored
from strongroom.llm.prefix_filter import find_cross_group_candidates
from strongroom.llm.shingles import (
    estimate_jaccard_similarity,
    lowest_estimate,
    shingle_set,
)
from strongroom.llm.tasks import prepare_executors
from strongroom.operators.skew import HotKeys


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and performance settings for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity, in percent, for two documents to be near duplicates.
    percent: int = 75
    sketch_size: int = 64
    # False-negative rate of the sketches for a pair exactly at the threshold. It drops sharply above the threshold.
    miss_rate: float = 1e-7
    # The remaining settings affect the query plan, never the result. Posting lists longer than this are oversized.
    longest_list: int = 8
    links_per_task: int = EDGES_PER_TASK
    # Maximum number of ids to broadcast when filtering texts by id. Above this, the texts are shuffled.
    broadcast_ids: int = 1_000_000

    @property
    def lowest_estimate(self) -> float:
        return lowest_estimate(self.percent, self.sketch_size, self.miss_rate)


def near_duplicate_groups(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its cluster's smallest id) and ``kept``.

    A null, empty or blank text has no shingles and forms a singleton cluster. Texts are never truncated.
    Rows with a null id are dropped. Rows sharing an id are treated as one document, using the longest text.
    Only ``doc_id`` and ``text`` are read, so other column names cannot collide. Empty input gives empty output.
    """
    prepare_executors(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text").where(
        col("doc_id").isNotNull()
    )
    sketches = stored(_build_shingle_sets(texts, config, keep=config.sketch_size)).rows
    agg_exprs = [
        F.min("doc_id").alias("doc_id"),
        first("size").alias("size"),
        first("hashes").alias("hashes"),
    ]
    deduped = stored(
        sketches.where(col("size") > 0).groupBy("digest").agg(*agg_exprs)
    ).rows
    clusters = _find_duplicate_clusters(texts, deduped.drop("digest"), config)
    roots = deduped.join(clusters, "doc_id", "left").select(
        "digest", coalesce("root", "doc_id").alias("root")
    )
    return (
        salted_join(
            sketches, roots, HotKeys.find(sketches, ["digest"]), "doc_id", "left"
        )
        .select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("root", "doc_id").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs`` to one row per cluster, keeping the smallest id. Rows with a null id are all kept."""
    drop_ids = stored(
        near_duplicate_groups(docs, config).where(~col("kept")).select("doc_id")
    ).rows
    keyed = docs.where(col("doc_id").isNotNull())
    dup_ids = stored(
        keyed.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    ).rows
    unique_rows = keyed.join(
        _broadcast_ids_if_small(drop_ids.union(dup_ids), config), "doc_id", "left_anti"
    )
    dup_rows = keyed.join(
        _broadcast_ids_if_small(dup_ids.join(drop_ids, "doc_id", "left_anti"), config),
        "doc_id",
        "left_semi",
    )
    longest_row = max_by(struct(*map(quoted, docs.columns)), _text_rank())
    deduped_rows = (
        dup_rows.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")
    )
    return (
        docs.where(col("doc_id").isNull())
        .unionByName(unique_rows)
        .unionByName(deduped_rows)
    )


def _text_rank() -> Column:
    """Return the sort key for texts that share an id: byte length, with the text hash as a tiebreaker."""
    return struct(octet_length("text").alias("bytes"), xxhash64("text").alias("hash"))


def _build_shingle_sets(
    texts: DataFrame, config: MinHash, keep: int | None = None
) -> DataFrame:
    shingles = shingle_set(col("text"), config.shingle_words, keep)
    sets = texts.select("doc_id", shingles.alias("set"), _text_rank().alias("rank"))
    return (
        sets.groupBy("doc_id")
        .agg(max_by("set", "rank").alias("set"))
        .select("doc_id", "set.*")
    )


def _broadcast_ids_if_small(ids: DataFrame, config: MinHash) -> DataFrame:
    table = stored(ids)
    return (
        broadcast(table.rows)
        if table.measures["count"] <= config.broadcast_ids
        else table.rows
    )


def _find_duplicate_clusters(
    texts: DataFrame, sketches: DataFrame, config: MinHash
) -> DataFrame:
    """Return the cluster ``root`` of each ``doc_id`` in ``sketches`` that is connected to a smaller id."""
    all_postings = sketches.select("doc_id", "size", explode("hashes").alias("value"))
    hot_keys = HotKeys.find(all_postings, ["value"])
    postings = stored(_shared_postings(all_postings, hot_keys, config)).rows
    oversized = postings.where(col("crowded") & (col("missing") <= 0))
    pairs = stored(
        _find_candidate_pairs(postings)
        .union(_pair_with_representatives(oversized, hot_keys))
        .distinct()
    ).rows
    jaccard_estimate = estimate_jaccard_similarity(
        col("low_hashes"), col("high_hashes"), config.sketch_size
    )
    filtered_pairs = _join_shingle_sets(pairs, sketches, config).where(
        jaccard_estimate >= config.lowest_estimate
    )
    candidates = stored(filtered_pairs.select("low", "high")).rows

    doc_ids = candidates.select(explode(array("low", "high")).alias("doc_id")).union(
        oversized.select("doc_id")
    )
    candidate_texts = texts.join(
        _broadcast_ids_if_small(doc_ids.distinct(), config), "doc_id", "left_semi"
    )
    sets = stored(_build_shingle_sets(candidate_texts, config).drop("digest")).rows
    clusters = find_connected_components(
        stored(_verify_pairs(candidates, sets, config)).rows, config.links_per_task
    )

    pending = sets.join(
        oversized.select("doc_id").distinct(), "doc_id", "left_semi"
    ).join(clusters, "doc_id", "left")
    grouped = stored(pending.withColumn("group", coalesce("root", "doc_id"))).rows
    new_edges = stored(
        _verify_pairs(
            stored(find_cross_group_candidates(grouped, config.percent)).rows,
            grouped,
            config,
        )
    )
    return (
        find_connected_components(clusters.union(new_edges.rows), config.links_per_task)
        if new_edges.measures["count"]
        else clusters
    )


def _shared_postings(
    postings: DataFrame, hot_keys: HotKeys, config: MinHash
) -> DataFrame:
    """Return postings for hash values found in multiple sketches, dropping documents that share too few to match.

    ``missing`` is the overlap a match still needs from short posting lists, assuming it shares all ``crowded`` ones.
    ``typicality`` increases with the document frequency of a document's hash values.
    """
    doc_freqs = stored(postings.groupBy("value").count().where(col("count") > 1)).rows
    doc_window = Window.partitionBy("doc_id")
    num_hashes = least("size", lit(config.sketch_size))
    min_overlap = ceil(num_hashes * config.lowest_estimate)
    is_oversized = col("count") > config.longest_list
    return (
        salted_join(postings, doc_freqs, hot_keys, "doc_id")
        .withColumns(
            {
                "crowded": is_oversized,
                "missing": min_overlap - count_if(is_oversized).over(doc_window),
                "typicality": F.sum("count").over(doc_window) / num_hashes,
                "shared": count("*").over(doc_window),
            }
        )
        .where(col("shared") >= min_overlap)
        .select("value", "doc_id", "size", "crowded", "missing", "typicality")
    )


def _find_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return the document pairs that co-occur in enough short posting lists."""
    members = sort_array(collect_list(struct("doc_id", "missing")))
    posting_lists = (
        postings.where(~col("crowded")).groupBy("value").agg(members.alias("members"))
    )
    later_members = F.slice("members", col("place") + 2, size("members"))
    return (
        posting_lists.select("members", posexplode("members").alias("place", "one"))
        .select("one", explode(later_members).alias("other"))
        .groupBy(col("one.doc_id").alias("low"), col("other.doc_id").alias("high"))
        .agg(
            (count("*") >= F.max(greatest("one.missing", "other.missing"))).alias(
                "enough"
            )
        )
        .where("enough")
        .select("low", "high")
    )


def _pair_with_representatives(postings: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Pair each posting list's members with its highest-``typicality`` member, which tends to be the original text."""
    representative = min_by("doc_id", struct(-col("typicality"), "size", "doc_id"))
    representatives = stored(
        postings.groupBy("value").agg(representative.alias("leader"))
    ).rows
    return (
        salted_join(postings, representatives, hot_keys, "doc_id")
        .where(col("doc_id") != col("leader"))
        .select(
            least("doc_id", "leader").alias("low"),
            greatest("doc_id", "leader").alias("high"),
        )
    )


def _join_shingle_sets(pairs: DataFrame, sets: DataFrame, config: MinHash) -> DataFrame:
    """Join both documents' sizes and hashes to materialized ``pairs``, dropping pairs too unequal in size to match."""
    hot_keys = {side: HotKeys.find(pairs, [side]) for side in ("high", "low")}
    for side, other_side in (("high", "low"), ("low", "high")):
        side_sets = sets.select("doc_id", "size", "hashes").toDF(
            side, f"{side}_size", f"{side}_hashes"
        )
        pairs = salted_join(pairs, side_sets, hot_keys[side], other_side)
    return pairs.where(
        100 * least("low_size", "high_size")
        >= config.percent * greatest("low_size", "high_size")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, config: MinHash) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold, using integer arithmetic."""
    overlap = size(array_intersect("low_hashes", "high_hashes")).cast("long")
    is_similar = (100 + config.percent) * overlap >= config.percent * (
        col("low_size") + col("high_size")
    )
    return (
        _join_shingle_sets(pairs, sets, config).where(is_similar).select("low", "high")
    )
