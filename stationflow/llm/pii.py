"""Detects and redacts PII by generating candidate spans, scoring them with boosted trees and applying thresholds.

The trees compile to a single column expression, so inference needs one scan, with no shuffle or Python UDFs.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    exists,
    exp,
    explode,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stationflow.llm.boosting import Tree, fit_trees, margin_column, margins
from stationflow.llm.columns import between_spans, let, merge_spans, prefix_scan, span
from stationflow.llm.corpus import annotate, text_or_empty
from stationflow.llm.pii_candidates import KINDS, extract_features, find_candidates
from stationflow.llm.training import fit_logistic, sigmoid

UNREACHABLE_THRESHOLD = 2.0


class SpanModel(NamedTuple):
    """Boosted trees, the ``slope`` and ``intercept`` that calibrate their log-odds, and a score threshold per kind."""

    forest: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def train_span_model(
    examples: DataFrame, max_rows: int = 20_000, min_precision: float = 0.95
) -> SpanModel:
    """Train on up to ``max_rows`` candidates from ``examples``, which has ``text`` and ground-truth ``spans``.

    A candidate is positive if its ``kind``, ``start`` and ``end`` match a ground-truth span. The trees are fitted
    on two thirds of the candidates. The rest are held out to calibrate the scores and to select, for each kind, the
    lowest threshold of at least 0.5 that achieves ``min_precision``. Kinds with no such threshold keep only their
    base spans.
    """
    candidate = col("candidate")

    def matches_candidate(true_span: Column) -> Column:
        return (true_span["kind"] == candidate["kind"]) & (
            _extent(true_span) == _extent(candidate)
        )

    candidates = examples.select(
        "text", "spans", explode(find_candidates(text_or_empty())).alias("candidate")
    )
    labelled = candidates.filter(~candidate["base"]).select(
        xxhash64("text", "candidate").alias("lot"),
        candidate["kind"].alias("kind"),
        coalesce(exists("spans", matches_candidate), lit(False)).alias("right"),
        extract_features(candidate).alias("features"),
    )
    rows = labelled.orderBy("lot").limit(max_rows).collect()
    feature_names = labelled.schema["features"].dataType.names

    def to_arrays(subset: list) -> tuple[dict[str, np.ndarray], np.ndarray]:
        matrix = np.array([row.features for row in subset], float).reshape(
            -1, len(feature_names)
        )
        return dict(zip(feature_names, matrix.T, strict=True)), np.array(
            [row.right for row in subset], bool
        )

    calibration_rows = rows[: len(rows) // 3]
    forest = fit_trees(*to_arrays(rows[len(calibration_rows) :]))
    features, labels = to_arrays(calibration_rows)
    margin = margins(forest, features)
    slope, intercept = fit_logistic(margin[:, None], labels).tolist()
    scores = sigmoid(slope * margin + intercept)
    kinds = np.array([row.kind for row in calibration_rows], object)
    thresholds = {
        kind: _threshold(scores[kinds == kind], labels[kinds == kind], min_precision)
        for kind in KINDS
    }
    return SpanModel(forest, slope, intercept, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column of detected PII, each with ``kind``, ``start``, ``end``, ``score`` and ``base``.

    Offsets are in code points and ``end`` is exclusive. Base spans are those that pass a validator; they score 1
    and are always kept. Other spans must meet the threshold for their kind and are dropped if nested in another
    selected span. Spans are sorted by start offset and then by `KINDS` order.

    Null and empty texts have no spans. Texts are never truncated. Rows are processed independently, including
    duplicates and regardless of id. Empty input yields empty output. An existing ``spans`` column is overwritten.
    """
    thresholds = lit([model.thresholds[kind] for kind in KINDS])

    def score_candidate(candidate: Column) -> Column:
        margin = let(
            extract_features(candidate),
            lambda features: margin_column(model.forest, features),
        )
        probability = 1 / (1 + exp(-(model.slope * margin + model.intercept)))
        fields = [
            candidate[name].alias(name)
            for name in ("start", "precedence", "end", "kind", "base")
        ]
        return struct(
            *fields, when(candidate["base"], 1.0).otherwise(probability).alias("score")
        )

    selected = F.filter(
        transform(find_candidates(text_or_empty()), score_candidate),
        lambda found: found["base"]
        | (found["score"] >= thresholds[found["precedence"]]),
    )
    spans = transform(
        sort_array(_drop_nested_spans(selected)),
        lambda found: found.dropFields("precedence"),
    )
    return annotate(docs, struct(spans.alias("spans")))


def redact(text: Column, spans: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping or adjacent spans with a single placeholder. Null text stays null."""
    merged_spans = merge_spans(transform(spans, _extent))
    segments = let(
        merged_spans, lambda pii_spans: between_spans(split(text, ""), pii_spans)
    )
    redacted = array_join(
        transform(segments, lambda chars: array_join(chars, "")), placeholder
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop non-base spans that are contained in a longer or higher-scoring span."""

    def add_sort_key(found: Column) -> Column:
        sort_key = found["start"], -found["end"], ~found["base"], -found["score"]
        return struct(*sort_key, found.alias("found"))

    def drop_nested(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda found, i: found["base"]
            | (i == 0)
            | (found["end"] > get(max_ends, i - 1)),
        )

    return let(
        sort_array(transform(spans, add_sort_key))["found"],
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: drop_nested(ordered, max_ends),
        ),
    )


def _extent(found: Column) -> Column:
    return span(found["start"], found["end"])


def _threshold(scores: np.ndarray, labels: np.ndarray, min_precision: float) -> float:
    for threshold in np.unique(np.append(scores[scores >= 0.5], 0.5)).tolist():
        selected_labels = labels[scores >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return threshold
    return UNREACHABLE_THRESHOLD
