"""Decision lists, learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994)."""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Sample = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on features given as Spark columns or NumPy arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, features: Mapping):
    """Return whether each row satisfies all conditions of a rule."""
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def first_match(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = lit(None).cast("string")
    for rule in reversed(rules):
        case_expr = when(
            covers(rule, features), " AND ".join(map(str, rule))
        ).otherwise(case_expr)
    return case_expr


def learn_rules(
    sample: Sample, labels: np.ndarray, min_precision: float, min_cover: int
) -> list[Rule]:
    """Learn an ordered list of rules that predict the positive ``labels``. The sample must be in random order.

    Each rule is grown on two thirds of the rows not covered by earlier rules and pruned on the remaining third.
    Learning stops at the first rule that covers fewer than ``min_cover`` positives or falls below ``min_precision``.
    """
    rules = []
    uncovered = np.ones(len(labels), bool)
    while (uncovered & labels).any():
        prune_mask = np.zeros_like(uncovered)
        for class_mask in (labels, ~labels):
            prune_mask[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        unpruned_rule = _grow_rule(sample, labels, uncovered & ~prune_mask)
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, sample, labels, prune_mask)
        covered = uncovered & covers(rule, sample)
        if labels[covered].sum() < min_cover or labels[covered].mean() < min_precision:
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(sample: Sample, labels: np.ndarray, mask: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until only positives are covered or no condition has positive gain."""
    rule = ()
    while not labels[mask].all():
        splits = [
            split
            for name, values in sample.items()
            for split in _best_splits(name, values[mask], labels[mask])
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        rule += (condition,)
        mask = mask & condition.holds(sample)
    return rule


def _best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (FOIL gain, relative margin, condition). The margin breaks ties."""
    bin_values, bin_ids = np.unique(values, return_inverse=True)
    if len(bin_values) < 2:
        return []
    rows_below = np.bincount(bin_ids).cumsum()[:-1]
    positives_below = np.bincount(bin_ids, labels).cumsum()[:-1]
    sides = {
        False: (positives_below, rows_below),
        True: (labels.sum() - positives_below, len(labels) - rows_below),
    }
    splits = []
    for above, (num_positives, num_rows) in sides.items():
        gains = num_positives * np.log2(
            np.maximum(num_positives, 1) / num_rows / labels.mean()
        )
        low, high = bin_values[gains.argmax() :][:2]
        margin = (high - low) / (abs(high) + abs(low))
        splits.append(
            (
                round(gains.max(), 9),
                margin,
                Condition(feature, above, float(low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    rule: Rule, sample: Sample, labels: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the best Laplace-smoothed precision on the held-out rows."""
    if not labels[mask].any():
        return rule

    def smoothed_precision(prefix: Rule) -> float:
        covered_labels = labels[mask & covers(prefix, sample)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=smoothed_precision
    )
