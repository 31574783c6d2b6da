"""Test multi-index hashing against a brute-force Hamming search."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from strongroom.llm import jobs, jobs_sql, multi_index, nearest_codes, sign_code
from strongroom.llm.multi_index import MultiIndex
from tests.llm.support import assert_equals_sql
from tests.support import to_multiset

CODES_SCHEMA = "id long, code binary"


def scan(codes, queries, k):
    distances = np.unpackbits(queries[:, None] ^ codes, axis=2).sum(axis=2)
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(distances, indices, axis=1), indices


def generate_clustered_codes(count, width, num_clusters, noise):
    rng = np.random.default_rng(count)
    centroids = rng.random((num_clusters, 8 * width)) < 0.5
    bit_flips = rng.random((count, 8 * width)) < noise
    return np.packbits(centroids[np.arange(count) % num_clusters] ^ bit_flips, axis=1)


@pytest.mark.parametrize(
    "count, width, noise",
    [(1, 8, 0.5), (7, 1, 0.5), (900, 2, 0.1), (3000, 8, 0.5), (800, 17, 0.1)],
)
def test_search_matches_brute_force_including_ties(count, width, noise, monkeypatch):
    monkeypatch.setattr(multi_index, "_AT_A_TIME", 500)
    codes = generate_clustered_codes(count, width, 5, noise)
    queries = np.concatenate([codes[:30], ~codes[:3]])
    np.testing.assert_array_equal(
        MultiIndex(codes).search(queries, 10), scan(codes, queries, 10)
    )


def test_search_finds_close_neighbours_without_full_scan():
    codes = generate_clustered_codes(20_000, 8, 1000, 0.03)
    index = MultiIndex(codes)
    np.testing.assert_array_equal(
        index.search(codes[:50], 10), scan(codes, codes[:50], 10)
    )
    assert index.verified < 0.02 * 50 * len(codes)


def test_sharded_search_is_exact_with_many_duplicate_codes(frame):
    codes = generate_clustered_codes(900, 8, 9, 0.2)
    codes[::3] = codes[0]
    items_df = frame(CODES_SCHEMA, *enumerate(map(bytes, codes)))
    neighbours_df = nearest_codes(
        items_df, items_df.where(col("id") < 40), k=5, shard_rows=200, block_queries=15
    )
    distances, indices = scan(codes, codes[:40], 5)
    assert to_multiset(neighbours_df) == to_multiset(
        (q, n + 1, indices[q, n], distances[q, n]) for q in range(40) for n in range(5)
    )


def test_handles_edge_case_rows_and_empty_input(frame):
    rows = [
        (1, b"\x00\x00"),
        (1, b"\x00\x00"),
        (2, b"\x03"),
        (2, b"\xff"),
        (3, None),
        (None, b"\x00\x00"),
        (4, b""),
    ]
    items_df = frame(
        f"{CODES_SCHEMA}, shard string, distance string",
        *[(*row, "a", "b") for row in rows],
    )
    queries_df = frame(CODES_SCHEMA, (9, b"\x01\x00"), (8, None))
    assert to_multiset(nearest_codes(items_df, queries_df)) == to_multiset(
        [(9, 1, 1, 1), (9, 2, 2, 1), (9, 3, 4, 1)]
    )
    assert (
        nearest_codes(items_df, frame(CODES_SCHEMA)).isEmpty()
        and nearest_codes(frame(CODES_SCHEMA), queries_df).isEmpty()
    )


def test_sign_code_sets_bits_for_positive_values(frame):
    vectors_df = frame(
        "v array<float>",
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 3.0, -4.0, 5.0],),
        ([],),
        (None,),
    )
    assert [row[0] for row in vectors_df.select(sign_code(col("v"))).collect()] == [
        b"\x86\x80",
        None,
        None,
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir / "sf0.1"
    assert_equals_sql(
        jobs.nearest_embeddings(spark, str(data_dir)),
        data_dir,
        "embeddings",
        jobs_sql.NEAREST_EMBEDDINGS,
    )
