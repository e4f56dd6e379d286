"""Test PII detection against reference regular expressions, and the model on held-out sentences.

All addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct

from stationflow.llm import boosting, plans
from stationflow.llm.pii import find_personal_data, redact, train_span_model
from stationflow.llm.pii_examples import example_sentences
from tests.llm.support import (
    assert_handles_extra_columns_and_empty_input,
    assert_no_python_udf_or_shuffle,
    documents,
    make_edge_case_rows,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows


def _digits(text):
    return [int(character) for character in text if character in "0123456789"]


def _is_valid_card_number(text):
    digits = _digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(_digits(text)) <= 15),
}


def _expected_base_span_types(text):
    if not re.search("[0-9@]", text or ""):
        return []
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(example_sentences(spark))


def test_base_spans_match_reference_and_are_always_retained(spark, small_dir, tmp_path):
    rng = random.Random(8)
    fragments = [*"@@..--  +()aé0", "\U0001f6b2", "a@b.c", "1.2", "255", "256", "0007"]
    fragments += ["4111 1111 1111 1111", "+49 30 12345"]
    rows = [
        (20_000 + i, "".join(rng.choices(fragments, k=i % 40))) for i in range(1_500)
    ]
    rows += [row for row in make_edge_case_rows() if row[0] not in (None, 9008)]
    rows += read_rows(small_dir, "documents", "doc_id", "text")
    result = plans.personal_data(
        spark,
        write_corpus(tmp_path, documents=[(*row, None, None, None) for row in rows]),
    )
    results_by_id = {row.doc_id: row for row in result.collect()}
    assert len(results_by_id) == len(rows)
    for doc_id, text in rows:
        spans, row = _expected_base_span_types(text), results_by_id[doc_id]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ), text
        assert (
            row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert [span for span in row.spans.split(",") if span in spans] == spans
        assert not row.spans or re.search("[0-9]{3}|@", text) or spans


def test_scales_to_long_repetitive_texts_and_many_matches(spark, model):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
        "x@y.z 1.2.3.4 " * 10_000,
    ]
    pii_df = find_personal_data(documents(spark, list(enumerate(texts))), model)
    base_spans = F.filter("spans", lambda span: span["base"])
    assert [row[0] for row in pii_df.select(size(base_spans)).collect()] == [
        0,
        0,
        0,
        1,
        20_000,
    ]


def test_redaction_depends_on_format_and_context(spark, model):
    key = "0f3a9c1e7b5d2468ace013579bdf02468ace1357"
    cases = {
        "Please call 212-555-0142 today.": "Please call _ today.",
        "Your order 212-555-0142 has left.": None,
        f'token = "{key}"': 'token = "_"',
        f"Fixed in commit {key}.": None,
        "My SSN is 000-12-3456, sorry": "My SSN is _, sorry",
        "Between 1990-2005 it cost $12.50, as of 2024-03-15 at 12:30:45.": None,
        "\U0001f6b2 é ann [at] example [dot] org or bo@example.org": "\U0001f6b2 é _ or _",
        "seen from 2001:db8:85a3::8a2e:370:7334 and 192.0.2.1": "seen from _ and _",
        "ring +1 (212) 555-0142": "ring _",
    }
    pii_df = find_personal_data(
        documents(spark, [*enumerate(cases), (99, None)]), model
    )
    redacted_df = pii_df.select("text", redact(col("text"), col("spans"), "_"))
    assert_same_rows(
        redacted_df,
        [
            *((text, redacted_text or text) for text, redacted_text in cases.items()),
            (None, None),
        ],
    )
    assert pii_df.filter("doc_id = 8").first().spans == [(5, 22, "phone", True, 1)]


def test_model_precision_recall_and_calibration_on_held_out_sentences(spark, model):
    held_out_df = (
        example_sentences(spark, 9_000)
        .offset(6_000)
        .withColumnRenamed("spans", "truth")
    )
    rows = find_personal_data(held_out_df, model).collect()
    predictions = [
        (span, row.truth) for row in rows for span in row.spans if not span.base
    ]
    is_correct = [
        (span.kind, span.start, span.end) in true_spans
        for span, true_spans in predictions
    ]
    is_detected = [
        any((s.kind, s.start, s.end) == row.truth[0] for s in row.spans)
        for row in rows
        if row.truth
    ]
    assert np.mean(is_correct) >= 0.95 and np.mean(is_detected) >= 0.95
    assert np.mean([span.score for span, _ in predictions]) == pytest.approx(
        np.mean(is_correct), abs=0.03
    )


def test_untrained_model_finds_only_base_spans(spark):
    untrained_model = train_span_model(example_sentences(spark, 0))
    (row,) = find_personal_data(
        documents(spark, [(1, "call 212-555-0142 or a@b.c")]), untrained_model
    ).collect()
    assert [span.kind for span in row.spans] == ["email"]


def test_boosted_trees_learn_xor_and_spark_margins_match_numpy(spark):
    points = np.random.default_rng(8).integers(0, 10, (600, 2)).astype(float)
    features = {"a": points[:, 0], "b": points[:, 1]}
    labels = (points[:, 0] > 3) ^ (points[:, 1] > 6)
    ensemble = boosting.fit_trees(features, labels, trees=10)
    margins_df = spark.createDataFrame(points, ["a", "b"]).select(
        boosting.margin_column(ensemble, struct("a", "b"))
    )
    assert [row[0] for row in margins_df.collect()] == pytest.approx(
        boosting.margins(ensemble, features)
    )
    assert ((boosting.margins(ensemble, features) > 0) == labels).all()


def test_handles_edge_case_tables_and_avoids_python_udfs_and_shuffles(
    spark, model, capsys
):
    assert_handles_extra_columns_and_empty_input(
        spark, lambda docs: find_personal_data(docs, model)
    )
    assert_no_python_udf_or_shuffle(
        find_personal_data(documents(spark, [(1, "a")]), model), capsys
    )
