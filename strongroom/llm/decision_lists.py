"""Decision lists learned by sequential covering, based on Cohen, "Fast Effective Rule Induction" (1995)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from strongroom.functions.columns import all_of


@dataclass(frozen=True)
class Threshold:
    """A condition on one feature: ``measure > value`` if ``above``, otherwise ``measure <= value``."""

    measure: str
    above: bool
    value: float

    def holds(
        self, features: Mapping[str, Column] | Mapping[str, np.ndarray]
    ) -> Column | np.ndarray:
        return (
            features[self.measure] > self.value
            if self.above
            else features[self.measure] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules, each a conjunction of threshold conditions."""

    rules: tuple[tuple[Threshold, ...], ...]

    @property
    def descriptions(self) -> list[str]:
        return [" and ".join(map(str, rule)) for rule in self.rules]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the description of the first matching rule, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule, description in zip(self.rules, self.descriptions, strict=True):
            case_expr = case_expr.when(
                all_of(condition.holds(features) for condition in rule), description
            )
        return case_expr


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    min_precision: float,
    min_support: int,
) -> DecisionList:
    """Learn rules that match the positive examples.

    Each rule is grown on two thirds of the examples that are still uncovered and pruned on the other third.
    Learning stops at the first rule that covers fewer than ``min_support`` positives or falls below ``min_precision``.
    """
    rules = []
    uncovered = np.ones(len(is_positive), bool)
    while (uncovered & is_positive).any():
        prune_mask = np.zeros(len(is_positive), bool)
        for class_mask in (is_positive, ~is_positive):
            prune_mask[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        rule = _prune_rule(
            _grow_rule(features, is_positive, uncovered & ~prune_mask),
            features,
            is_positive,
            prune_mask,
        )
        covered = _coverage_mask(rule, features, uncovered)
        true_positives = (covered & is_positive).sum()
        if not rule or true_positives < max(min_support, min_precision * covered.sum()):
            break
        rules.append(tuple(rule))
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _coverage_mask(
    rule: Sequence[Threshold],
    features: Mapping[str, np.ndarray],
    subset_mask: np.ndarray,
) -> np.ndarray:
    return np.logical_and.reduce(
        [subset_mask, *(condition.holds(features) for condition in rule)]
    )


def _grow_rule(
    features: Mapping[str, np.ndarray], is_positive: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add the highest-gain condition until the rule covers only positives or there is no further gain."""
    rule = []
    while (covered & ~is_positive).any():
        candidates = [
            _find_best_threshold(name, above, values[covered], is_positive[covered])
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule.append(condition)
        covered = covered & condition.holds(features)
    return rule


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, Threshold | None]:
    """Return the highest FOIL gain and its threshold, the midpoint between two adjacent values."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(is_positive[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if not len(splits):
        return 0.0, None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / is_positive.mean()
    )
    best_split = splits[gains.argmax()]
    return gains.max(), Threshold(
        name, above, float(values[best_split] + values[best_split + 1]) / 2
    )


def _prune_rule(
    rule: list[Threshold],
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    prune_mask: np.ndarray,
) -> list[Threshold]:
    """Return the shortest prefix of the rule that achieves the best score on the pruning set."""

    def score_prefix(length: int) -> int:
        covered = _coverage_mask(rule[:length], features, prune_mask)
        return (covered & is_positive).sum() - (covered & ~is_positive).sum()

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
