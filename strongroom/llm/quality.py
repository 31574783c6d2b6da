"""Quality filtering with interpretable rules learned from labelled documents. No Python runs on the executors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct

from strongroom.llm.decision_lists import DecisionList, learn_decision_list
from strongroom.llm.frames import (
    sample_labelled_texts,
    let,
    text_or_empty,
    expand_struct,
)
from strongroom.llm.text_statistics import text_counts, text_ratios

# Baseline thresholds: a text with fewer words or a higher repeated-word percentage fails regardless of learned rules.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_REPORTED_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rejection rules from ``labels``, which has the columns ``doc_id`` and ``quality`` (1 good, 0 bad).

    Features are computed in Spark for a sample of at most ``max_examples`` labelled documents, so no text is
    collected to the driver. Null labels are ignored. No rules are learned unless both classes are present.
    """
    feature_names = list(text_ratios(col("counts")))
    ratios = let(
        text_counts(text_or_empty()),
        lambda counts: array(*text_ratios(counts).values()),
    )
    examples = sorted(
        sample_labelled_texts(docs, labels, "quality", max_examples)
        .select("doc_id", "label", ratios.alias("ratios"))
        .groupBy("doc_id", "label")
        .agg(F.max("ratios").alias("ratios"))
        .collect()
    )
    features = np.array([example.ratios for example in examples]).reshape(
        -1, len(feature_names)
    )
    is_bad = np.array([example.label == 0 for example in examples], bool)
    return learn_decision_list(
        dict(zip(feature_names, features.T, strict=True)),
        is_bad,
        min_precision,
        min_support,
    )


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the main text metrics, ``base_failed``, ``rejected_by`` (the first matching learned rule) and ``kept``.

    Null text is treated as empty and fails the minimum word count. Long texts are not truncated. Rows are evaluated
    independently, so duplicates get the same result and empty input gives empty output. A value equal to a
    threshold does not exceed it. Existing columns with the same names are overwritten.
    """
    return expand_struct(docs, _evaluate_rules(rules))


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``judge_quality``, without adding any columns."""
    return docs.where(_evaluate_rules(rules).kept)


def _evaluate_rules(rules: DecisionList) -> Column:
    def build_result(counts: Column) -> Column:
        too_repetitive = (
            100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
        )
        base_failed = (counts.n_words < MIN_WORDS) | too_repetitive
        rejected_by = rules.first_match(text_ratios(counts))
        return struct(
            *[counts[name].alias(name) for name in _REPORTED_METRICS],
            base_failed.alias("base_failed"),
            (~base_failed & rejected_by.isNull()).alias("kept"),
            rejected_by.alias("rejected_by"),
        )

    return let(text_counts(text_or_empty()), build_result)
