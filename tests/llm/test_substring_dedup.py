"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import pytest

from stationflow.llm import plans, plans_sql
from stationflow.llm.bundles import map_bundles
from stationflow.llm.corpus import keyed_texts
from stationflow.llm.stretches import find_shared_segments
from stationflow.llm.substring_dedup import (
    SuffixTreeConfig,
    find_duplicate_occurrences,
    plan_prefixes,
    remove_repeated_passages,
)
from tests.llm.support import (
    assert_handles_extra_columns_and_empty_input,
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    split_on_whitespace,
)
from tests.support import assert_same_rows, create_df, group_by_key


def _reference_substring_dedup(rows, min_words):
    def get_ngrams(text):
        words = split_on_whitespace(text)
        return [
            tuple(words[pos : pos + min_words])
            for pos in range(len(words) - min_words + 1)
        ]

    min_rank_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: -rank(row[0])):
        min_rank_by_ngram |= dict.fromkeys(get_ngrams(text), rank(doc_id))
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(text))
            if min_rank_by_ngram[ngram] < rank(doc_id)
        ]
        removed = {pos + offset for pos in starts for offset in range(min_words)}
        remaining_words = [
            word
            for pos, word in enumerate(split_on_whitespace(text))
            if pos not in removed
        ]
        yield doc_id, " ".join(remaining_words), len(remaining_words) + len(
            removed
        ), len(removed)


def _assert_matches_reference(spark, rows, min_words=13, **settings):
    result = remove_repeated_passages(
        documents(spark, rows).repartition(5), min_words, **settings
    )
    assert_same_rows(
        result.drop("removed"), list(_reference_substring_dedup(rows, min_words))
    )


def _create_spans_df(spark, texts):
    rows = [(i, 0, 0, len(text.split()), text) for i, text in enumerate(texts)]
    return create_df(
        spark, "rank bigint, variant int, start int, end int, text string", rows
    )


def test_matches_reference_at_min_words_boundary_and_on_edge_case_rows(spark):
    below_threshold = generate_text("twelve", 12)
    at_threshold = generate_text("thirteen", 13)
    long_text = generate_text("long", 30_000)
    rows = [
        (1, f"a {below_threshold} b {at_threshold} c {at_threshold}"),
        (2, f"d {below_threshold} e\n{at_threshold.replace(' ', chr(9))}"),
        (3, at_threshold.upper()),
        (9500, f"{long_text[:90_000]} changed {long_text[90_000:]} end"),
    ]
    _assert_matches_reference(spark, rows + make_edge_case_rows())


@pytest.mark.parametrize(
    "min_words, extra_depth, group_suffixes",
    [(13, 3, 100_000), (6, 5, 12), (5, 0, 3), (1, 2, 50)],
)
def test_result_is_independent_of_partitioning_and_tree_depth(
    spark, min_words, extra_depth, group_suffixes
):
    rng = random.Random(min_words)
    alphabet = ["a", "a\x01", "ab"][: 2 if min_words > 10 else 3]
    frequent_passage = generate_text("crowded", 15)
    rows = [
        (i, " ".join(rng.choices(alphabet, k=rng.randrange(60)))) for i in range(80)
    ]
    rows += [
        (
            100 + i,
            f"{generate_text(i, 3, 4)} {frequent_passage} {generate_text(i + 1_000, 4, 4)}",
        )
        for i in range(40)
    ]
    _assert_matches_reference(
        spark, rows, min_words, extra_depth=extra_depth, group_suffixes=group_suffixes
    )


def test_prefilter_keeps_passages_when_first_doc_ids_tie_across_partitions(spark):
    passage_a = generate_text("one", 13)
    passage_b = generate_text("other", 13)
    first_partition = [
        (None, passage_a),
        (5, passage_a),
        (9, passage_b),
        (6, passage_b),
    ]
    second_partition = [(None, f"{passage_a} end"), (9, f"{passage_b} end")]
    rdd = spark.sparkContext.parallelize(
        [first_partition, second_partition], 2
    ).flatMap(list)
    segments = find_shared_segments(
        keyed_texts(spark.createDataFrame(rdd, "doc_id bigint, text string")), 13
    )
    assert segments.filter("start = 0 AND end >= 13").count() == 6


def test_subtree_reports_maximal_repeats_without_redundant_suffixes(spark):
    segments = _create_spans_df(spark, ["x a b c d e y", "z a b c d e w", "b c d v"])
    repeats = find_duplicate_occurrences(
        segments, SuffixTreeConfig(min_words=3, max_words=9), group_suffixes=100
    )
    assert_same_rows(
        repeats.select("rank", "start", "end"), [(1, 1, 6), (2, 0, 3), (1, 2, 5)]
    )


def test_only_frequent_prefixes_are_extended(spark):
    segments = _create_spans_df(spark, [f"a b c{i} d" for i in range(5)])
    frequent_prefixes, has_oversized_group = plan_prefixes(
        segments, SuffixTreeConfig(min_words=4, max_words=4), group_suffixes=4
    )
    assert len(frequent_prefixes) == 2 and not has_oversized_group


def test_prefilter_returns_tight_bounds_around_shared_text(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 500)} {generate_text('shared', 20)} {generate_text(doc_id + 1_000, 500)}",
        )
        for doc_id in (1, 2)
    ]
    segments = find_shared_segments(
        keyed_texts(documents(spark, rows)), window=13
    ).collect()
    assert len(segments) == 2 and all(
        494 <= row.start <= 500 and 520 <= row.end <= 526 for row in segments
    )


def test_seeds_and_suffixes_are_shuffled_in_size_bounded_batches(spark, monkeypatch):
    recorded_shuffles = []

    def spy_map_bundles(bundles, *args):
        recorded_shuffles.append(
            bundles.selectExpr("bundle", "length(records) AS size").collect()
        )
        return map_bundles(bundles, *args)

    for module in ("stretches", "substring_dedup"):
        monkeypatch.setattr(f"stationflow.llm.{module}.map_bundles", spy_map_bundles)
    monkeypatch.setattr("stationflow.llm.stretches.TEXT_BYTES_PER_BUNDLE", 5_000)
    text = " ".join(f"w{i}" for i in range(50_000))
    _assert_matches_reference(
        spark, [(1, text), (2, text[5_000:])], group_suffixes=500, waves=1
    )

    assert len(recorded_shuffles) == 2
    for rows in recorded_shuffles:
        assert len(rows) < 500 and len(group_by_key(rows)) > 100
        assert (
            max(map(sum, group_by_key(rows).values()))
            < 2 * 500 * SuffixTreeConfig(13, 16).leaf.itemsize
        )


def test_plan_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        plans.substring_dedup(spark, tiny_dir), tiny_dir, plans_sql.SUBSTRING_DEDUP
    )


def test_handles_edge_case_tables(spark):
    assert_handles_extra_columns_and_empty_input(spark, remove_repeated_passages)
