"""Tests for toxicity scoring on held-out documents. The insults in the small corpus are synthetic words."""

import random
import zlib

import pytest

from stationflow.llm import plans
from stationflow.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    assert_handles_extra_columns_and_empty_input,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, create_df

INSULTS = ("zorch", "wuxxle", "quabbit")


def _generate_text(seed, toxic, length=120):
    rng = random.Random(seed)
    words = generate_text(seed, length, vocabulary=400).split()
    for _ in range(3 * toxic):
        words[rng.randrange(length)] = rng.choice(INSULTS)
    return " ".join(words)


LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]
TEXTS = [(doc_id, _generate_text(doc_id, toxic)) for doc_id, toxic in LABELS]


def _train_model(spark, labels, **bounds):
    docs_df = documents(spark, TEXTS + make_edge_case_rows(long_words=100))
    return train_toxicity_model(
        docs_df, create_df(spark, "doc_id bigint, toxic int", labels), **bounds
    )


@pytest.fixture(scope="module")
def model(spark):
    return _train_model(
        spark, [*LABELS, (9001, 0), (9002, 0), (9008, 0), (None, 1), (9004, None)]
    )


def test_classifies_held_out_documents(spark, large_dir):
    true_labels = dict(read_rows(large_dir, "labels", "doc_id", "toxic"))
    result = plans.toxicity_scores(spark, large_dir).toPandas()
    assert sorted(result.doc_id) == sorted(
        doc_id for (doc_id,) in read_rows(large_dir, "documents", "doc_id")
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.5)).all()
    )

    toxic, clean = (
        result.score[
            result.held_out & (result.doc_id.map(true_labels) == label)
        ].to_numpy()
        for label in (1, 0)
    )
    assert (toxic[:, None] > clean).mean() >= 0.95
    assert (toxic >= 0.5).mean() >= 0.9 and (clean >= 0.5).mean() <= 0.02


def test_held_out_labels_and_other_columns_do_not_affect_scores(spark, tmp_path):
    def compute_scores(name, flip_held_out, source):
        labels = [
            (n, None, toxic ^ (flip_held_out and zlib.crc32(str(n).encode()) % 5 == 0))
            for n, toxic in LABELS
        ]
        docs = [(*row, source, source, None) for row in TEXTS]
        return plans.toxicity_scores(
            spark, write_corpus(tmp_path / name, documents=docs, labels=labels)
        )

    assert_same_rows(
        compute_scores("flipped", True, "other"), compute_scores("plain", False, None)
    )


def test_detects_insults_case_insensitively_and_at_end_of_long_text(spark, model):
    expected_by_text = {
        _generate_text("clean", False): False,
        _generate_text("toxic", True): True,
        _generate_text("shouted", True).upper().replace(" ", "!! "): True,
        _generate_text("long", False, 20_000): False,
        f"{_generate_text('long', False, 20_000)} {_generate_text('end', True)} {_generate_text('very end', True)}": True,
    }
    scored_rows = score_toxicity(
        documents(spark, list(enumerate(expected_by_text))), model
    ).collect()
    assert {row.text: row.score >= 0.5 for row in scored_rows} == expected_by_text


def test_learns_stem_from_variants_in_only_two_documents(spark):
    def text_with_variants(seed, *suffixes):
        return " ".join(
            [*(f"snorgle{suffix}" for suffix in suffixes), _generate_text(seed, False)]
        )

    texts = [
        *TEXTS,
        (300, text_with_variants(300, "s", "d", "r")),
        (301, text_with_variants(301, "ness", "y", "ful")),
    ]
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", [*LABELS, (300, 1), (301, 1)]
    )
    trained_model = train_toxicity_model(documents(spark, texts), labels_df)
    unseen = [
        (
            1,
            f"{text_with_variants('first', 'hood')} {text_with_variants('second', 'dom')}",
        ),
        (2, text_with_variants("clean")),
    ]
    assert [
        row.score >= 0.5
        for row in score_toxicity(documents(spark, unseen), trained_model).collect()
    ] == [True, False]


def test_oversized_examples_do_not_consume_training_byte_budget(spark):
    long_docs = [
        (doc_id, _generate_text(doc_id, True, 20_000)) for doc_id in range(300, 340)
    ]
    labels_df = create_df(
        spark,
        "doc_id bigint, toxic int",
        LABELS + [(doc_id, 1) for doc_id, _ in long_docs],
    )
    long_docs_model, baseline_model = (
        train_toxicity_model(documents(spark, texts), labels_df, max_bytes=100_000)
        for texts in (TEXTS + long_docs, TEXTS)
    )
    assert (
        long_docs_model.dictionaries == baseline_model.dictionaries
        and baseline_model.dictionaries.toxic
    )


def test_edge_case_rows_score_low_and_blank_rows_score_zero(spark, model):
    scored_rows = score_toxicity(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert [(row.doc_id, row.text) for row in scored_rows] == make_edge_case_rows()
    assert all(
        0 <= row.score < 0.5 and (row.score == 0) == (not (row.text or "").strip())
        for row in scored_rows
    )
    assert_handles_extra_columns_and_empty_input(
        spark, lambda docs_df: score_toxicity(docs_df, model)
    )


@pytest.mark.parametrize(
    "labels, bounds", [([], {}), ([(0, 1), (4, 1)], {}), (LABELS, {"max_bytes": 10})]
)
def test_scores_near_zero_when_a_training_class_is_missing(spark, labels, bounds):
    scored_df = score_toxicity(
        documents(spark, TEXTS[:8]), _train_model(spark, labels, **bounds)
    )
    assert all(row.score < 0.01 for row in scored_df.collect())


def test_trains_with_one_example_per_class(spark):
    scored_df = score_toxicity(
        documents(spark, TEXTS[:8]), _train_model(spark, LABELS, max_rows=1)
    )
    assert all(0 <= row.score <= 1 for row in scored_df.collect())
