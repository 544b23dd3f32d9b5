"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, ICML 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", Column, np.ndarray)

_COMPARISONS = {"<=": operator.le, ">": operator.gt}
_PRUNING_SET_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    comparison: str
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        return _COMPARISONS[self.comparison](features[self.feature], self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    verdict: bool

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that predicts the label of the first matching rule, or `default` if none matches."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self, features: Mapping[str, Column]) -> Column:
        return self._first_match(
            features, [rule.verdict for rule in self.rules], lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if none matches."""
        return self._first_match(
            features, [str(rule) for rule in self.rules], lit(None).cast("string")
        )

    def _first_match(
        self, features: Mapping[str, Column], outcomes: Sequence, default: Column
    ) -> Column:
        branches = [
            (rule.holds(features), outcome)
            for rule, outcome in zip(self.rules, outcomes)
        ]
        if not branches:
            return default
        return reduce(
            lambda acc, branch: acc.when(*branch), branches[1:], when(*branches[0])
        ).otherwise(default)


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_conditions: int = 4,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules for the minority class of the boolean `labels`. The examples must be in random order.

    Each rule is grown on two thirds of the examples that no earlier rule covers and pruned on the rest. Training
    stops at the first rule with fewer than `min_support` true positives, or at least as many false positives as true
    positives. With no examples, the list has no rules and predicts true.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    uncovered = np.ones(len(labels), bool)
    rules = []
    while (is_target & uncovered).any():
        prune_mask = np.zeros(len(labels), bool)
        for stratum in (is_target, ~is_target):
            prune_mask[
                np.flatnonzero(stratum & uncovered)[
                    _PRUNING_SET_STRIDE - 1 :: _PRUNING_SET_STRIDE
                ]
            ] = True
        conditions = _grow_rule(
            features, is_target, uncovered & ~prune_mask, max_conditions
        )
        if not conditions:
            break
        candidates = [
            Rule(conditions[:length], not default)
            for length in range(1, len(conditions) + 1)
        ]
        rule = max(
            candidates,
            key=lambda candidate: _estimate_precision(
                is_target[candidate.holds(features) & prune_mask]
            ),
        )
        covered = rule.holds(features) & uncovered
        meets_precision = (
            _estimate_precision(is_target[covered & prune_mask]) >= 0.5
            and _estimate_precision(is_target[covered]) > 0.5
        )
        if not meets_precision or is_target[covered].sum() < min_support:
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules), default)


def _estimate_precision(is_target: np.ndarray) -> float:
    """Return the Laplace-smoothed precision, which is 0.5 when no examples are covered."""
    return (is_target.sum() + 1) / (len(is_target) + 2)


def _grow_rule(
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest gain until only target-class examples are covered."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and not is_target[covered].all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(
                name, features[name][covered], is_target[covered]
            )
        ]
        (gain, _), condition = max(
            splits, key=operator.itemgetter(0), default=((0, 0), None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return tuple(conditions)


def _find_best_splits(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best split in each direction, scored by information gain and then by the gap around the threshold."""
    distinct, value_indices, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    if len(distinct) < 2:
        return []
    positives_below = np.cumsum(np.bincount(value_indices, is_target))[:-1]
    total_below = np.cumsum(counts)[:-1]
    sides = {
        "<=": (positives_below, total_below),
        ">": (is_target.sum() - positives_below, len(values) - total_below),
    }
    splits = []
    for comparison, (true_positives, num_covered) in sides.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / num_covered / is_target.mean()
        )
        low, high = distinct[gains.argmax() :][:2].tolist()
        splits.append(
            (
                (gains.max(), (high - low) / values.std()),
                Condition(feature, comparison, (low + high) / 2),
            )
        )
    return splits
