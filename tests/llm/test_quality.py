"""Test quality statistics against a Python reference, and learned rules against known rules and held-out labels."""

import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from stationflow.llm import plans
from stationflow.llm.decision_lists import Condition, covers, first_match, learn_rules
from stationflow.llm.quality import evaluate_quality, learn_quality_rules
from tests.llm.support import (
    assert_handles_extra_columns_and_empty_input,
    assert_no_python_udf_or_shuffle,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows, create_df

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
SYMBOL_RATIO_RULES = [(Condition("symbols_per_word", True, 0.1),)]


def _expected_base_columns(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "c#", "\n", "\r\n", "\t", "<é> "], k=n)))
        for n in range(200)
    ]
    rows += [(300, "a b " * 30_000), *make_edge_case_rows()]
    result = evaluate_quality(documents(spark, rows), [])
    assert_same_rows(
        result.select(BASE_COLUMNS), [_expected_base_columns(*row) for row in rows]
    )


def test_base_and_learned_rules_at_threshold_boundaries(spark):
    repeated_text = f"{generate_text(1, 15)} {generate_text(1, 15)}"
    expected_by_text = {
        generate_text(0, 49): (True, None, False),
        generate_text(0, 50): (False, None, True),
        f"{repeated_text} {generate_text(2, 30)}": (False, None, True),
        f"{repeated_text} {generate_text(2, 29)}": (True, None, False),
        generate_text(0, 50) + "#" * 5: (False, None, True),
        generate_text(0, 50) + "#" * 6: (False, "symbols_per_word > 0.1", False),
    }
    result = evaluate_quality(
        documents(spark, list(enumerate(expected_by_text))), SYMBOL_RATIO_RULES
    ).collect()
    assert {
        row.text: (row.base_failed, row.rejected_by, row.kept) for row in result
    } == expected_by_text


def test_learned_rules_classify_held_out_documents_correctly(spark, small_dir):
    result = plans.quality_rules(spark, small_dir).collect()
    input_rows = read_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:7] for row in result],
        [_expected_base_columns(*row) for row in input_rows],
    )

    labels = read_rows(small_dir, "labels", "doc_id", "quality")
    held_out = {
        doc_id: bool(quality)
        for doc_id, quality in labels
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    predictions_and_labels = [
        (row.kept, held_out[row.doc_id])
        for row in result
        if row.doc_id in held_out and not row.base_failed
    ]
    assert set(predictions_and_labels) == {(True, True), (False, False)}


def test_sequential_covering_recovers_two_conjunctions_despite_label_noise():
    rng = np.random.default_rng(4)

    def generate_dataset():
        features = {name: rng.random(4_000) for name in "abcd"}
        return features, ((features["a"] > 0.7) & (features["b"] <= 0.5)) | (
            features["c"] > 0.9
        )

    (train_features, train_labels), (test_features, test_labels) = (
        generate_dataset(),
        generate_dataset(),
    )
    rules = learn_rules(
        train_features,
        train_labels ^ (rng.random(4_000) < 0.03),
        min_precision=0.8,
        min_cover=20,
    )
    assert (
        np.any([covers(rule, test_features) for rule in rules], axis=0) == test_labels
    ).mean() >= 0.98
    assert len(rules) <= 4 and max(map(len, rules)) <= 5
    assert (
        learn_rules(
            train_features, rng.random(4_000) < 0.2, min_precision=0.8, min_cover=20
        )
        == []
    )


def test_first_match_returns_description_of_first_matching_rule(spark):
    rules = [
        (Condition("id", True, 0.5), Condition("id", False, 1)),
        (Condition("id", True, 0),),
    ]
    result = spark.range(3).select(first_match(rules, {"id": col("id")})).collect()
    assert [row[0] for row in result] == [None, "id > 0.5 AND id <= 1", "id > 0"]


def test_learns_no_rules_without_both_classes(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 60)),
            (2, generate_text(2, 60)),
            *make_edge_case_rows(long_words=100),
        ],
    )
    for labels in (
        [],
        [(1, 0), (2, 0), (9001, 1), (None, 1), (9008, None)],
        [(1, 1), (2, 1)],
    ):
        assert (
            learn_quality_rules(
                docs, create_df(spark, "doc_id bigint, quality int", labels)
            )
            == []
        )


def test_handles_edge_case_tables_and_avoids_python_udfs_and_shuffles(spark, capsys):
    assert_handles_extra_columns_and_empty_input(
        spark, lambda docs: evaluate_quality(docs, SYMBOL_RATIO_RULES)
    )
    filtered_df = evaluate_quality(
        documents(spark, [(1, "a")]), SYMBOL_RATIO_RULES
    ).filter("kept")
    assert_no_python_udf_or_shuffle(filtered_df, capsys)
