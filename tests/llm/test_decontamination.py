"""Tests decontamination against a brute-force n-gram reference implementation. Benchmark items are synthetic."""

import random

import pytest

from stationflow.llm import plans, plans_sql
from stationflow.llm.decontamination import find_contamination
from stationflow.llm.tables import SCHEMAS
from tests.llm.support import (
    assert_handles_extra_columns_and_empty_input,
    assert_matches_sql,
    split_normalized_words,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df, group_by_key

EDGE_CASE_ITEMS = [
    (50, None),
    (51, "?!"),
    (None, "one"),
    (52, generate_text("long", 30_000)[-90:]),
    (53, "Éa"),
    (53, "Éa"),
]


def _reference_decontamination(rows, items):
    tokenized = [
        (item_id, tuple(split_normalized_words(text)))
        for item_id, text in items
        if split_normalized_words(text)
    ]
    ids_by_ngram = group_by_key(
        (words[i : i + 10], item_id)
        for item_id, words in tokenized
        for i in range(max(len(words) - 9, 1))
    )
    for doc_id, text in rows:
        words, matched_positions, matched_ids = (
            tuple(split_normalized_words(text)),
            set(),
            set(),
        )
        for i in range(len(words)):
            for ngram in {
                words[i : i + size] for size in range(1, 11)
            } & ids_by_ngram.keys():
                matched_positions.update(range(i, i + len(ngram)))
                matched_ids.update(ids_by_ngram[ngram])
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 300])
def test_finds_all_matches_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(7)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "ab"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (item_id, make_random_text(rng.randint(7, 14))) for item_id in range(14)
    ] + EDGE_CASE_ITEMS
    rows = [(i, make_random_text(i)) for i in range(90)] + make_edge_case_rows()
    benchmark = create_df(spark, SCHEMAS["benchmark"], items)
    result = find_contamination(
        documents(spark, rows), benchmark, automaton_bytes=automaton_bytes
    )
    assert_same_rows(
        result.drop("text", "passages"), list(_reference_decontamination(rows, items))
    )


def test_maps_question_and_answer_matches_to_original_character_offsets(spark):
    items = create_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "Which café is it?", "The red one")],
    )
    text = "\U0001f6b2 é... WHICH  café,\nis it!? Not the red ones, but (the RED one)."
    (row,) = find_contamination(
        documents(spark, [(1, text)]), items, ["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.passages] == [
        "WHICH  café,\nis it",
        "the RED one",
    ]
    assert (row.n_hit, row.item_ids) == (7, ["q"])


def test_plan_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        plans.benchmark_contamination(spark, tiny_dir),
        tiny_dir,
        plans_sql.BENCHMARK_CONTAMINATION,
    )


@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS, []])
def test_handles_extra_columns_and_empty_input(spark, items):
    benchmark = create_df(spark, SCHEMAS["benchmark"], items)
    assert_handles_extra_columns_and_empty_input(
        spark, lambda docs: find_contamination(docs, benchmark)
    )
