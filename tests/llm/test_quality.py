"""Test text metrics against a Python reference, and learned rules against ground-truth rules and held-out labels."""

from collections import Counter
from random import Random

import numpy as np

from strongroom.llm import drop_low_quality, fit_quality_rules, jobs, judge_quality
from strongroom.llm.decision_lists import DecisionList, Threshold, learn_decision_list
from tests.llm.support import DOCS_SCHEMA, collect_by_id, generate_text, split_words
from tests.support import to_multiset, get_physical_plan

NO_RULES = DecisionList(())
LABELS_SCHEMA = "doc_id long, quality int"


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
        not failed,
    )


def test_metrics_match_python_reference(frame):
    rng = Random(1)
    tokens = [
        "a",
        "b",
        "c",
        "A",
        "é😀",
        "#|",
        "\u00a0",
        "\u2028",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(400))) for _ in range(200)]
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts += [
        None,
        "",
        " \n \n",
        "a",
        "a a a",
        "a a a a",
        half_repeated,
        generate_text(3, 150_000),
        "spam " * 150_000,
    ]
    metrics_df = judge_quality(frame(DOCS_SCHEMA, *enumerate(texts)), NO_RULES).drop(
        "text", "rejected_by"
    )
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, *expected_metrics(text)) for doc_id, text in enumerate(texts)
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    rules = learn_decision_list(
        features, true_labels ^ (rng.random(6000) < 0.03), 0.8, 10
    ).rules
    predictions = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == true_labels).mean() > 0.99
    assert sum(map(len, rules)) <= 8


def test_rejected_by_reports_first_matching_rule(frame):
    symbol_threshold = Threshold("symbols_per_word", True, 0.5)
    capital_threshold = Threshold("capital_share", True, 0.5)
    text = generate_text(1, 60)
    rows = [
        (1, text),
        (2, text + "#" * 30),
        (3, text.upper() + "#" * 31),
        (4, text.upper()),
        (None, None),
    ]
    docs_df = frame(f"{DOCS_SCHEMA}, kept string", *[(*row, "old") for row in rows])
    rules = DecisionList(((symbol_threshold,), (capital_threshold,)))
    results = {
        doc_id: (row.kept, row.rejected_by)
        for doc_id, row in collect_by_id(judge_quality(docs_df, rules)).items()
    }
    assert results == {
        1: (True, None),
        2: (True, None),
        3: (False, "symbols_per_word > 0.5"),
        4: (False, "capital_share > 0.5"),
        None: (False, None),
    }
    assert to_multiset(drop_low_quality(docs_df.union(docs_df), rules)) == to_multiset(
        [(*row, "old") for row in rows[:2]] * 2
    )


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        jobs.read_table(spark, str(sample_dir / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs_df, labels_df.where(~jobs.is_held_out()))
    rows = (
        judge_quality(docs_df.where(jobs.is_held_out()), rules)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        np.mean([(row.rejected_by is None) == (row.quality == 1) for row in rows])
        >= 0.97
    )


def test_fit_returns_no_rules_without_both_classes(frame):
    docs_df = frame(DOCS_SCHEMA, (1, "a"), (1, "a"), (2, None), (None, "b"))
    assert (
        fit_quality_rules(
            docs_df, frame(LABELS_SCHEMA, (1, 0), (1, 0), (2, 0), (None, 1), (3, 1))
        )
        == NO_RULES
    )
    assert (
        fit_quality_rules(docs_df, frame(LABELS_SCHEMA, (1, 1), (2, None))) == NO_RULES
    )
    assert fit_quality_rules(frame(DOCS_SCHEMA), frame(LABELS_SCHEMA)) == NO_RULES
    assert judge_quality(frame(DOCS_SCHEMA), NO_RULES).collect() == []


def test_quality_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_physical_plan(jobs.quality_verdicts(spark, str(sample_dir / "sf0.001")))
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
