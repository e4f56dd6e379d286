"""Bounded sampling of labelled documents and calibration helpers shared by the classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from stationflow.llm.corpus import text_or_empty

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the holdout fold; false for a null id."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return coalesce(fold == 0, lit(False))


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, dropping null ids, null labels and ids with conflicting labels."""
    non_null = labels.select(
        "doc_id", col(label_col).cast("boolean").alias("label")
    ).dropna()
    label_ranges = non_null.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample ``text`` and ``label`` for up to ``max_rows`` documents, deterministically by id hash (``lot``).

    If an id has several texts, the lexicographically smallest is used.
    """
    sampled_labels = (
        labels.withColumn("lot", xxhash64("doc_id")).orderBy("lot").limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("lot", "label").agg(F.min("text").alias("text"))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(margin / 2))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
) -> np.ndarray:
    """Fit a ridge logistic regression with Newton's method and return the weights, intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([ridge] * features.shape[1] + [1e-3])
    weights = np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        margin = design @ candidate
        return (
            np.logaddexp(0, np.where(labels, -margin, margin)).sum()
            + candidate @ penalty @ candidate / 2
        )

    for _ in range(100):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + penalty
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - penalty @ weights)
        while np.abs(step).max() > 1e-8 and loss(weights + step) > loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-8:
            break
        weights += step
    return weights
