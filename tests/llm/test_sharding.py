"""Test shard assignment against a pure Python prefix sum implementation."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from strongroom.llm import assign_shards, jobs, write_shards
from tests.llm.support import DOCS_SCHEMA
from tests.support import to_multiset, configured, get_physical_plan


def expected_shard_assignments(sizes, num_shards):
    offset, rows_per_shard = 0, Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        yield size, shard, rows_per_shard[shard]
        rows_per_shard[shard] += 1
        offset += size


def test_assigns_shards_by_global_prefix_sum(spark, frame):
    rng = Random(1)
    texts = [
        rng.choice([None, "", "é" * rng.randrange(200), "copy", "copy"])
        for _ in range(500)
    ]
    rows = rng.sample(list(enumerate(texts)), 500)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        sharded_df = assign_shards(frame(DOCS_SCHEMA, *rows).repartition(5), 7).select(
            "doc_id", "size", "shard", "slot"
        )
    sizes = [len((text or "").encode()) + 8 for text in texts]
    assert to_multiset(sharded_df) == to_multiset(
        (doc_id, *assignment)
        for doc_id, assignment in enumerate(expected_shard_assignments(sizes, 7))
    )
    assert "SinglePartition" not in get_physical_plan(sharded_df)


def test_assigns_slots_to_edge_case_rows_and_overwrites_conflicting_columns(frame):
    rows = [(None, None), (1, "same"), (1, "same"), (2, "x" * 2_000_000), (3, "")]
    docs_df = frame(
        f"{DOCS_SCHEMA}, shard string, `a.b` int", *[(*row, "old", 1) for row in rows]
    )
    sharded_df = assign_shards(docs_df, 4).select("doc_id", "shard", "slot", "`a.b`")
    assert to_multiset(sharded_df) == to_multiset(
        [(None, 0, 0, 1), (1, 0, 1, 1), (1, 0, 2, 1), (2, 2, 0, 1), (3, 3, 0, 1)]
    )


def test_large_sizes_and_shard_counts_do_not_overflow(frame):
    df = frame("doc_id long, bytes long", (1, 10**15), (2, 10**15))
    sharded_df = assign_shards(df, 10**6, col("bytes"), [col("doc_id")])
    assert to_multiset(sharded_df.select("doc_id", "shard")) == to_multiset(
        [(1, 250_000), (2, 750_000)]
    )


def test_accepts_empty_input_and_rejects_zero_shards(frame):
    assert assign_shards(frame(DOCS_SCHEMA), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(frame(DOCS_SCHEMA), 0)


def test_written_shard_contains_its_assigned_documents(spark, frame, tmp_path):
    rows = [(doc_id, f"text {doc_id:03}") for doc_id in range(30)]
    write_shards(frame(DOCS_SCHEMA, *rows), str(tmp_path / "shards"), 3)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards" / "shard=1")).select(
            "doc_id", "text"
        )
    ) == to_multiset(rows[10:20])


def test_manifest_is_balanced_to_within_one_document(spark, sample_dir):
    rows = sorted(jobs.shard_manifest(spark, str(sample_dir / "sf0.01")).collect())
    sizes = [row.size for row in rows]
    assert [(row.size, row.shard, row.slot) for row in rows] == list(
        expected_shard_assignments(sizes, 24)
    )
    for shard in range(24):
        assert abs(
            sum(row.size for row in rows if row.shard == shard) - sum(sizes) / 24
        ) <= max(sizes)
