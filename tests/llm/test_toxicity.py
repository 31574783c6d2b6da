"""Test the toxicity model against reference formulas and held-out labels. All insults are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from strongroom.llm import fit_toxicity_model, jobs, score_toxicity, toxicity
from tests.llm.support import DOCS_SCHEMA, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"
TEXTS = [
    generate_text(doc_id, 30) + " you grubwhack" * (doc_id % 4 == 0)
    for doc_id in range(120)
]


def buckets(text):
    return Counter(np.concatenate(list(toxicity.ngram_buckets(text))).tolist())


@pytest.fixture(scope="module")
def model(frame):
    labels_df = frame(
        LABELS_SCHEMA,
        *[(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)],
        (120, None),
        (None, 1),
    )
    return fit_toxicity_model(
        frame(DOCS_SCHEMA, *enumerate([*TEXTS, "unlabelled"]), (None, "no id")),
        labels_df,
    )


def test_ratios_are_smoothed_log_count_ratios(model):
    toxic_counts = Counter(bucket for text in TEXTS[::4] for bucket in buckets(text))
    total_counts = Counter(bucket for text in TEXTS for bucket in buckets(text))

    def log_prob(counts, bucket):
        return math.log((counts[bucket] + 1) / (counts.total() + len(total_counts)))

    clean_counts = total_counts - toxic_counts
    assert model.ratios == pytest.approx(
        [log_prob(toxic_counts, n) - log_prob(clean_counts, n) for n in model.buckets]
    )


def test_scores_match_linear_model_for_edge_case_and_long_texts(frame, model):
    texts = [
        None,
        "",
        "😀",
        generate_text(500, 30),
        "YOU GRUBWHACKS",
        "YOU GRUBWHACKS",
        "x " * 1_200_000 + "you grubwhack",
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, score string", *[(None, text, "old") for text in texts]
    )
    weights = dict(
        zip(model.buckets.tolist(), model.ratios * model.coefficients, strict=True)
    )
    for row in score_toxicity(docs_df, model).collect():
        counts = buckets(row.text or "").items()
        margin = model.intercept + sum(
            weights.get(bucket, 0) * math.log1p(count) for bucket, count in counts
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))
        assert (row.score >= 0.3) == ("grubwhack" in (row.text or "").lower())


def test_windowing_does_not_drop_or_duplicate_ngrams(monkeypatch):
    expected = buckets(TEXTS[0])
    monkeypatch.setattr(toxicity, "_WINDOW_CHARACTERS", 7)
    assert buckets(TEXTS[0]) == expected


def test_scores_fall_back_to_prior_when_a_class_is_missing(frame):
    docs_df = frame(DOCS_SCHEMA, (1, "some text"), (2, None))
    all_toxic_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, frame(LABELS_SCHEMA, (1, 1), (2, 1)))
    )
    assert [row.score > 0.5 for row in all_toxic_df.collect()] == [True, True]
    untrained_model = fit_toxicity_model(frame(DOCS_SCHEMA), frame(LABELS_SCHEMA))
    assert [
        row.score < 0.05 for row in score_toxicity(docs_df, untrained_model).collect()
    ] == [True, True]
    assert score_toxicity(frame(DOCS_SCHEMA), untrained_model).collect() == []


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.1")
    scored_df = (
        jobs.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_df.collect()
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
