"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql.functions import col, spark_partition_id

from strongroom.llm import (
    MinHash,
    drop_near_duplicates,
    jobs,
    jobs_sql,
    near_duplicate_groups,
)
from strongroom.llm.components import find_connected_components
from strongroom.llm.prefix_filter import find_cross_group_candidates
from strongroom.llm.shingles import (
    estimate_jaccard_similarity,
    lowest_estimate,
    shingle_hashes,
)
from strongroom.operators.skew import HOT_KEY_SETTING
from tests.llm.support import DOCS_SCHEMA, assert_equals_sql, generate_text, split_words
from tests.support import to_multiset, configured


def shingles(text):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def brute_force_clusters(texts):
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and not shingle_sets[a].isdisjoint(shingle_sets[b])
            and is_similar(shingle_sets[a], shingle_sets[b])
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def build_edge_case_corpus():
    """Build a corpus of chained edits, variants above and below the threshold, a shared passage and edge cases."""
    rng = Random(5)
    edit_tree = [generate_text(1, 120)]
    passage = generate_text(3, 70)
    for _ in range(120):
        edit_tree.append(
            apply_random_edits(rng.choice(edit_tree), rng, rng.randint(1, 4))
        )
    variants = [
        apply_random_edits(generate_text(2, 100), rng, rng.randint(1, 4))
        for _ in range(80)
    ]
    shared_passage_texts = [
        f"{passage} {generate_text(100 + i, rng.randint(8, 40))}" for i in range(60)
    ]
    long_text = generate_text(4, 60_000)
    threshold_cases = [
        "a b c d e f g",
        "A B C\td\ne  f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "É x",
        "é x",
        long_text,
        apply_random_edits(long_text, rng, 900),
    ]
    texts = (
        edit_tree
        + variants
        + shared_passage_texts
        + threshold_cases
        + edge_cases
        + [generate_text(6, 30)] * 40
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [MinHash(), MinHash(longest_list=1, broadcast_ids=0, links_per_task=150)],
    ids=["defaults", "every list crowded and nothing broadcast"],
)
def test_groups_match_brute_force(frame, settings):
    texts = build_edge_case_corpus()
    groups_df = near_duplicate_groups(
        frame(DOCS_SCHEMA, *enumerate(texts)).repartition(3), settings
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_clusters(texts))


def test_skewed_groups_are_spread_across_partitions_without_changing_results(
    spark, frame
):
    texts = build_edge_case_corpus() + [generate_text(7, 30)] * 400 + [None] * 400
    no_aqe_conf = {
        HOT_KEY_SETTING: "5",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, no_aqe_conf):
        groups_df = near_duplicate_groups(
            frame(DOCS_SCHEMA, *enumerate(texts))
        ).withColumn("task", spark_partition_id())
        rows = groups_df.collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        brute_force_clusters(texts)
    )
    assert max(Counter(row.task for row in rows).values()) < 300


def test_job_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir / "sf0.01"
    assert_equals_sql(
        jobs.near_duplicates(spark, str(data_dir)),
        data_dir,
        "documents",
        jobs_sql.NEAR_DUPLICATES,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    expected_rows = [
        (1, text, "a", 1),
        (3, other_text, None, 3),
        (4, None, "d", 4),
        (5, None, "e", 5),
        (None, text, "f", 6),
    ]
    duplicate_rows = [
        (2, f"{text} more", "b", 2),
        (2, f"{text} more", "b", 2),
        (3, other_text, None, 3),
        (3, "shorter", "c", 7),
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, kept string, `row.count` int", *expected_rows, *duplicate_rows
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(expected_rows)


def test_empty_input_returns_no_groups(frame):
    assert near_duplicate_groups(frame(DOCS_SCHEMA)).collect() == []


def test_candidates_include_all_cross_group_matches_and_no_same_group_pairs(
    frame, either_path
):
    rng = Random(2)
    hash_sets = [set(rng.sample(range(16), rng.randint(1, 14))) for _ in range(150)]
    rows = [
        (doc_id, doc_id % 3, len(hashes), sorted(hashes))
        for doc_id, hashes in enumerate(hash_sets)
    ]
    candidates = to_multiset(
        find_cross_group_candidates(
            frame("doc_id long, group long, size long, hashes array<long>", *rows), 75
        )
    )
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(150), 2)
        if (a - b) % 3 and is_similar(hash_sets[a], hash_sets[b])
    }
    assert expected_pairs and expected_pairs <= set(candidates)
    assert all((a - b) % 3 for a, b in candidates)


def test_shared_passage_below_threshold_yields_no_candidates(frame):
    rows = [
        (n, n, 120, [*range(100), *range(1000 * n, 1000 * n + 20)])
        for n in range(1, 400)
    ]
    assert find_cross_group_candidates(
        frame("doc_id long, group long, size long, hashes array<long>", *rows), 75
    ).isEmpty()


def test_chain_spanning_partitions_forms_one_connected_component(frame):
    ids = Random(3).sample(range(300), 300)
    components_df = find_connected_components(
        frame("low long, high long", *zip(ids, ids[1:], strict=False)),
        links_per_task=200,
    )
    assert to_multiset(components_df) == to_multiset(
        (node_id, 0) for node_id in range(1, 300)
    )


def test_jaccard_estimate_uses_only_union_sketch(frame):
    pair_df = frame("one array<long>, other array<long>", ([1, 2, 4, 9], [2, 3, 4, 9]))
    assert (
        pair_df.select(
            estimate_jaccard_similarity(col("one"), col("other"), 4)
        ).first()[0]
        == 0.5
    )


def test_lower_false_negative_rate_lowers_estimate_cutoff():
    assert (
        0
        < lowest_estimate(75, 64, 1e-9)
        < lowest_estimate(75, 64, 1e-3)
        < lowest_estimate(75, 64, 1)
        < 0.75
    )


def test_shingle_hashes_distinguish_word_order_and_boundaries():
    texts = [b"a b c d e", b"e d c b a", b"ab c d e", b"a bc d e", b"a b c d"]
    assert len({shingle_hashes(text, 5).item() for text in texts}) == len(texts)
