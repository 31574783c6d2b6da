"""Test bucket boundaries against an exhaustive search and batches against reference tokenizer output."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strongroom.llm import BytePairTokenizer, fill_batches, plan_batches
from strongroom.llm.packing import optimal_boundaries
from strongroom.llm.vocabularies import vocabulary_path
from tests.llm.support import DOCS_SCHEMA, generate_text


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BytePairTokenizer(spark, vocabulary_path("byte_bpe_50k.tiktoken"))


def padded_size(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets and boundaries == sorted(set(boundaries))
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_batches_contain_each_token_once_and_respect_token_budget(frame, tokenizer):
    edge_cases = [
        None,
        "",
        "<|endoftext|> isn't special  \n\n here 😀 ",
        generate_text(0, 5000),
        *["a copy"] * 60,
    ]
    texts = edge_cases + [generate_text(n, n) for n in range(1, 60)]
    docs_df = frame(
        f"{DOCS_SCHEMA}, bucket string",
        *[(doc_id, text, "clash") for doc_id, text in enumerate(texts)],
    )
    plan_df = plan_batches(
        docs_df, tokenizer, max_length=128, buckets=4, token_budget=512
    )
    rows = fill_batches(plan_df, docs_df, tokenizer).collect()

    tokens_by_doc = defaultdict(list)
    batches = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.token_start):
        assert row.input_ids[row.n_tokens :] == [tokenizer.end_of_text] * (
            row.padded_length - row.n_tokens
        )
        tokens_by_doc[row.doc_id] += row.input_ids[: row.n_tokens]
        batches[row.batch_id].append(row)
    ref_tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    ref_tokenizer.encode_special_tokens = True
    assert tokens_by_doc == {
        doc_id: [*ref_tokenizer.encode(text or "").ids, 50256]
        for doc_id, text in enumerate(texts)
    }

    boundaries = optimal_boundaries(Counter(row.n_tokens for row in rows), 4)
    assert all(
        row.padded_length == min(bound for bound in boundaries if bound >= row.n_tokens)
        for row in rows
    )
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length != length
        )
        assert (
            len(batch) == 512 // length
            or is_last_in_bucket
            and len(batch) < 512 // length
        )


def test_null_and_duplicate_ids_are_packed_with_correct_text(frame, tokenizer):
    docs_df = frame(DOCS_SCHEMA, (None, "a"), (1, "a"), (1, "a"), (1, "b"))
    rows = fill_batches(plan_batches(docs_df, tokenizer), docs_df, tokenizer).collect()
    assert Counter((row.doc_id, row.input_ids[0]) for row in rows) == {
        (None, 64): 1,
        (1, 64): 2,
        (1, 65): 1,
    }
    assert sorted(row.slot for row in rows) == [0, 1, 2, 3]


def test_tokenizes_very_long_single_character_runs(frame, tokenizer):
    plan_df = plan_batches(
        frame(DOCS_SCHEMA, (1, " " * 1_500_000 + "x"), (2, "a" * 1_500_000)), tokenizer
    )
    assert dict(plan_df.groupBy("doc_id").sum("n_tokens").collect()) == {
        1: 1_500_001,
        2: 375_001,
    }


def test_handles_empty_input_and_rejects_invalid_settings(frame, tokenizer):
    assert (
        fill_batches(
            plan_batches(frame(DOCS_SCHEMA), tokenizer), frame(DOCS_SCHEMA), tokenizer
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        plan_batches(frame(DOCS_SCHEMA), tokenizer, max_length=100, token_budget=99)
