"""Gradient-boosted trees for binary classification, fitted on a small sample and applied as one Spark expression."""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from stationflow.llm.training import sigmoid

Sample = Mapping[str, np.ndarray]


class Split(NamedTuple):
    """An internal tree node. Leaves are plain floats holding their contribution to the log-odds."""

    feature: str
    threshold: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    sample: Sample,
    labels: np.ndarray,
    trees: int = 40,
    max_depth: int = 3,
    learning_rate: float = 0.4,
    l2: float = 1.0,
) -> list[Tree]:
    """Fit a boosted ensemble in which each tree takes a Newton step on the logistic loss of the preceding trees."""
    binned = {
        name: np.unique(values, return_inverse=True) for name, values in sample.items()
    }
    ensemble, margin = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = sigmoid(margin)
        residual = learning_rate * (labels - probs)
        hessian = probs * (1 - probs)
        ensemble.append(
            _grow_tree(binned, np.arange(len(labels)), residual, hessian, max_depth, l2)
        )
        margin += margins(ensemble[-1:], sample)
    return ensemble


def margins(ensemble: list[Tree], sample: Sample) -> np.ndarray:
    """Return the predicted log-odds for each row of a sample."""
    base_margin = np.zeros(len(next(iter(sample.values()))))
    return sum(
        (_evaluate_tree(tree, sample, np.where) for tree in ensemble), base_margin
    )


def margin_column(ensemble: list[Tree], features: Column) -> Column:
    """Return the predicted log-odds for a struct of features, as a sum of CASE expressions."""

    def case_when(condition: Column, left, right) -> Column:
        return when(condition, left).otherwise(right)

    return reduce(
        operator.add,
        (_evaluate_tree(tree, features, case_when) for tree in ensemble),
        lit(0.0),
    )


def _evaluate_tree(tree: Tree, features, if_else):
    if not isinstance(tree, Split):
        return tree
    left, right = (
        _evaluate_tree(child, features, if_else) for child in (tree.low, tree.high)
    )
    return if_else(features[tree.feature] <= tree.threshold, left, right)


def _grow_tree(
    binned: Mapping,
    rows: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    max_depth: int,
    l2: float,
) -> Tree:
    total_resid = residual[rows].sum()
    total_hess = hessian[rows].sum()
    best_split = None
    best_score = total_resid**2 / (total_hess + l2) + 1e-3
    for name, (bin_values, bin_ids) in binned.items() if max_depth else ():
        left_resid, left_hess = (
            np.bincount(bin_ids[rows], stat[rows]).cumsum()[:-1]
            for stat in (residual, hessian)
        )
        scores = left_resid**2 / (left_hess + l2) + (
            total_resid - left_resid
        ) ** 2 / (total_hess - left_hess + l2)
        if len(scores) and scores.max() > best_score:
            best_split = (name, scores.argmax())
            best_score = scores.max()
    if best_split is None:
        return float(total_resid / (total_hess + l2))

    name, split_bin = best_split
    bin_values, bin_ids = binned[name]
    is_left = bin_ids[rows] <= split_bin
    left, right = (
        _grow_tree(binned, rows[mask], residual, hessian, max_depth - 1, l2)
        for mask in (is_left, ~is_left)
    )
    return Split(
        name, float(bin_values[split_bin] + bin_values[split_bin + 1]) / 2, left, right
    )
