"""Length-bucketed training batches, with bucket boundaries chosen to minimise padding."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    xxhash64,
)

from strongroom.llm.frames import stored, text_or_empty
from strongroom.llm.prefix_sums import with_prefix_sums
from strongroom.llm.tasks import lengths_to_offsets
from strongroom.llm.vocabularies import BytePairTokenizer


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending bucket boundaries that minimise the total padded token count.

    ``histogram`` maps each sequence length to its count. Only observed lengths can be optimal boundaries. Each
    dynamic programming pass adds one bucket, after which ``cost[n]`` is the minimum padded size of the sequences
    with the ``n`` shortest lengths.
    """
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    cost = cum_counts * np.array([0, *lengths])
    splits = []
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost = cost
        cost = cost.copy()
        split = np.zeros(len(cum_counts), int)
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                prev_cost[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            split[end], cost[end] = candidate_costs.argmin(), candidate_costs.min()
        splits.append(split)
    ends = [len(lengths)]
    for split in reversed(splits):
        ends.append(split[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def plan_batches(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Split documents into token sequences and assign each to a batch slot, without shuffling any text.

    Each row describes ``n_tokens`` tokens starting at ``token_start`` in the document identified by ``doc_id`` and
    ``text_hash``. It includes the ``bucket``, that bucket's ``padded_length``, and a ``batch_id`` and ``slot``, both
    contiguous from 0. Within a bucket, sequence order is randomized by ``seed``, and every batch except the last
    holds as many sequences as fit in ``token_budget``.

    Long texts are split into sequences of up to ``max_length`` tokens, never truncated. A null or empty text becomes
    one end-of-text token. Null ids and duplicate rows are batched as usual; ``source_row`` distinguishes duplicates.
    Only ``doc_id`` and ``text`` are read, and empty input produces no batches.
    """
    if buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError(
            "packing needs a bucket, and a token budget that holds the longest sequence"
        )
    text = text_or_empty()
    source_cols = [
        "doc_id",
        xxhash64(text).alias("text_hash"),
        monotonically_increasing_id().alias("source_row"),
    ]
    token_counts = stored(
        docs.select(*source_cols, tokenizer.count(text).alias("total"))
    )
    starts = sequence(
        lit(0).cast("long"), col("total") - 1, lit(max_length).cast("long")
    )
    sequences = (
        token_counts.rows.withColumn("token_start", explode(starts))
        .withColumn(
            "n_tokens",
            least(col("total") - col("token_start"), lit(max_length)).cast("int"),
        )
        .drop("total")
    )

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = np.array(optimal_boundaries(histogram, buckets) or [max_length])
    bucket_counts = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(boundaries, list(histogram)),
        np.array(list(histogram.values()), np.int64),
    )
    batch_size = token_budget // boundaries
    rank_offsets = lengths_to_offsets(bucket_counts)
    batch_offsets = lengths_to_offsets(-(-bucket_counts // batch_size))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return lit(values.tolist())[col("bucket")]

    # Rank globally rather than per bucket, so that a large bucket is spread across as many tasks as it needs.
    bucket = size(
        F.filter(lit(boundaries.tolist()), lambda boundary: boundary < col("n_tokens"))
    )
    sequence_key = [col("doc_id"), col("text_hash"), col("token_start")]
    sort_keys = [col("bucket"), xxhash64(lit(seed), *sequence_key), *sequence_key]
    ranked, _ = with_prefix_sums(
        sequences.withColumn("bucket", bucket), sort_keys, {"rank": lit(1)}
    )
    position = col("rank") - lookup_by_bucket(rank_offsets)
    return ranked.withColumns(
        {
            "padded_length": lookup_by_bucket(boundaries),
            "batch_id": lookup_by_bucket(batch_offsets)
            + call_function("div", position, lookup_by_bucket(batch_size)),
            "slot": (position % lookup_by_bucket(batch_size)).cast("int"),
        }
    ).drop("rank")


def fill_batches(
    plan: DataFrame, docs: DataFrame, tokenizer: BytePairTokenizer
) -> DataFrame:
    """Add each sequence's ``input_ids`` to a batch plan for ``docs``, padded to the bucket length with end-of-text ids.

    Raw text is smaller than its token ids, so texts are shuffled first and then tokenized, once per source row.
    """
    text = text_or_empty()
    join_key = struct("doc_id", xxhash64(text).alias("text_hash"))
    texts = docs.select(join_key.alias("document"), text.alias("text")).dropDuplicates(
        ["document"]
    )
    doc_sequences = plan.groupBy(
        struct("doc_id", "text_hash").alias("document"), "source_row"
    ).agg(collect_list(struct(*plan.columns)).alias("sequences"))
    tokens = F.slice("ids", (col("token_start") + 1).cast("int"), col("n_tokens"))
    padding = array_repeat(
        lit(tokenizer.end_of_text), col("padded_length") - col("n_tokens")
    )
    return (
        texts.join(doc_sequences, "document")
        .select("sequences", tokenizer.ids(col("text")).alias("ids"))
        .select(inline("sequences"), "ids")
        .select(*plan.columns, concat(tokens, padding).alias("input_ids"))
    )
