"""Tests for the edit-distance join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from strongroom.operators import similarity
from strongroom.operators.similarity import find_similar_rows, find_similar_texts
from tests.support import to_multiset


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    curr_row[j] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index] + rng.choice(["", *"añ🙂 "]) + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"), [(2, 1000), (2, 3), (1, 3), (3, 20)]
)
def test_finds_all_pairs_regardless_of_bucket_splitting(frame, max_edits, bucket_size):
    rng = random.Random(max_edits)
    # Synthetic names with random typos.
    originals = ["", "a", "aña", "aaaaaaa", "ana peña", "ana peña de la 🙂 sierra"]
    rows = [
        (rng.randrange(2), add_typos(rng, rng.choice(originals))) for _ in range(300)
    ]
    expected = [
        (left_block, left, right, distance)
        for (left_block, left), (right_block, right) in combinations(
            sorted(set(rows)), 2
        )
        if left_block == right_block
        and (distance := edit_distance(left, right)) <= max_edits
    ]
    df = frame("block int, name string", *rows, (None, "aña"), (None, "ana"), (0, None))
    assert to_multiset(
        find_similar_texts(df, "name", ["block"], max_edits, bucket_size)
    ) == to_multiset(expected)


def test_common_prefix_does_not_cause_quadratic_comparisons(frame, monkeypatch):
    rng = random.Random(1)
    join_candidates = similarity._meet
    candidate_counts = []
    names = [
        "maria guadalupe " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
        for _ in range(3000)
    ]

    def join_and_count_candidates(*args):
        candidate_counts.append(join_candidates(*args).count())
        return join_candidates(*args)

    monkeypatch.setattr(similarity, "_meet", join_and_count_candidates)
    find_similar_texts(
        frame("block int, name string", *[(0, name) for name in names]),
        "name",
        ["block"],
        2,
    )
    assert sum(candidate_counts) < 20 * len(names)


def test_exact_and_fuzzy_matches_are_paired_once(frame):
    people = [(3, "ana", 0), (1, "ana", 0), (2, "anna", 0), (4, "ana", 1), (5, "bo", 0)]
    df = frame("id int, name string, block int", *people)
    assert to_multiset(
        find_similar_rows(df, "id", "name", ["block"], 1)
    ) == to_multiset([(1, 3, 0), (1, 2, 1), (2, 3, 1)])
