"""Test code lengths against a reference coder and predictions against held-out labels. The languages are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from strongroom.llm import (
    context_trees,
    drop_unidentified,
    fit_language_model,
    identify_language,
    jobs,
)
from tests.llm.support import DOCS_SCHEMA, collect_by_id, generate_text
from tests.support import to_multiset

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {"aa": "ka lo mi nu re sa", "bb": "ché ön zu wy gri fé"}
TRAINING_ROWS = [
    (generate_text(seed, 200, syllables).replace(".", ""), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(5)
]


@pytest.fixture(scope="module")
def model(frame):
    return fit_language_model(
        frame(
            LABELLED_SCHEMA,
            *TRAINING_ROWS,
            (None, "aa"),
            ("123", "cc"),
            ("unlabelled", None),
        ),
        order=3,
    )


def reference_bits(training_texts, text, order=3):
    def get_context_byte_pairs(text):
        padded = b" " * order + text.encode()
        return [
            ([padded[i - n : i] for n in range(order, -1, -1)], padded[i])
            for i in range(order, len(padded))
        ]

    counts_by_context, bits = defaultdict(Counter), 0
    for contexts, byte in (
        pair for example in training_texts for pair in get_context_byte_pairs(example)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for contexts, byte in get_context_byte_pairs(text):
        excluded = set()
        for byte_counts in filter(
            None, (counts_by_context[context] for context in contexts)
        ):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_coder(frame, model):
    texts = [
        generate_text(9, 9, SYLLABLES["aa"]),
        generate_text(9, 9, SYLLABLES["bb"]),
        "kazu",
        "q",
        "kaq lok 日本",
    ]
    for row in identify_language(
        frame(DOCS_SCHEMA, *enumerate(texts)), model
    ).collect():
        bits = {
            lang: reference_bits(
                [text for text, label in TRAINING_ROWS if label == lang], row.text
            )
            for lang in SYLLABLES
        }
        min_bits = min(bits.values())
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.bits_per_byte * len(row.text.encode()) == pytest.approx(min_bits)
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - lang_bits) for lang_bits in bits.values())
        )


def test_pruned_tree_respects_max_nodes_and_probabilities_sum_to_one(frame):
    for tree in fit_language_model(
        frame(LABELLED_SCHEMA, *TRAINING_ROWS), order=3, max_nodes=200
    ).values():
        assert 20 < (tree.counts > 0).sum() <= 100
        for context in (b"kal", b" zu", b"xxk", b"xyz"):
            ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_windowed_ngrams_respect_text_boundaries(monkeypatch):
    monkeypatch.setattr(context_trees, "_WINDOW_BYTES", 3)
    ngrams_by_text = [[], [], []]
    for ngrams, offsets in context_trees.iter_byte_ngrams([b"abcde", b"", b"fg"], 1):
        for text_ngrams, chunk in zip(
            ngrams_by_text, np.split(ngrams, offsets[1:-1]), strict=True
        ):
            text_ngrams += [ngram.to_bytes(2, "big") for ngram in chunk.tolist()]
    assert ngrams_by_text == [[b" a", b"ab", b"bc", b"cd", b"de"], [], [b" f", b"fg"]]


def test_handles_edge_case_and_long_texts(frame, model):
    mostly_bb_text = (
        f"{generate_text(1, 1000, SYLLABLES['aa'])} " * 20
        + f"{generate_text(1, 1000, SYLLABLES['bb'])} " * 600
    )
    texts = [None, "", "12 + 3 € 😀", "KALO!! MINU### RESA", mostly_bb_text]
    docs_df = frame(
        f"{DOCS_SCHEMA}, score string",
        *[(doc_id, text, "old") for doc_id, text in enumerate(texts)],
    )
    rows_by_id = collect_by_id(identify_language(docs_df, model))
    assert [rows_by_id[doc_id].lang_pred for doc_id in range(5)] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
    ]
    assert (rows_by_id[0].score, rows_by_id[0].bits_per_byte) == (0, None)


def test_drops_excluded_unknown_and_ambiguous_languages(frame, model):
    expected_rows = [(1, "kalomi resa"), (1, "kalomi resa"), (None, "nure saka")]
    docs_df = frame(
        DOCS_SCHEMA,
        *expected_rows,
        (2, "chéön zuwy"),
        (3, None),
        (4, "совсем другой язык"),
    )
    assert to_multiset(
        drop_unidentified(docs_df, model, languages=["aa"], max_bits_per_byte=8)
    ) == to_multiset(expected_rows)
    ambiguous_model = {"b": model["aa"], "a": model["aa"]}
    assert identify_language(docs_df, ambiguous_model).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)
    assert drop_unidentified(docs_df, ambiguous_model).isEmpty()


def test_handles_empty_input_and_empty_model(frame, model):
    assert fit_language_model(frame(LABELLED_SCHEMA)) == {}
    assert (
        identify_language(frame(DOCS_SCHEMA, (1, "text")), {}).first().lang_pred
        == "und"
    )
    assert identify_language(frame(DOCS_SCHEMA), model).collect() == []


def test_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.01")
    predictions_df = jobs.language_predictions(spark, data_dir).where("held_out")
    rows = predictions_df.join(
        jobs.read_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
