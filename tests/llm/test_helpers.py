"""Tests for the column expressions and task helpers shared by the operators."""

import itertools
import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stationflow.llm import columns, tasks
from stationflow.llm.training import get_consistent_labels, sample_labelled_docs
from tests.llm.support import documents, split_on_whitespace
from tests.support import assert_same_rows, create_df


def test_prefix_scan_computes_running_totals(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 3, 4, 5, 8, 9, 100)]
    totals = columns.prefix_scan(col("numbers"), lambda acc, x: acc + x)
    result = spark.createDataFrame(
        [(numbers,) for numbers in arrays], "numbers array<int>"
    ).select(totals)
    assert [row[0] for row in result.collect()] == [
        list(itertools.accumulate(numbers)) for numbers in arrays
    ]


def test_merge_spans_preserves_coverage_and_between_spans_returns_gaps(spark):
    rng = random.Random(1)
    cases = [
        [
            (start, start + rng.randint(1, 9))
            for start in rng.choices(range(40), k=i % 9)
        ]
        for i in range(60)
    ]
    merged_col = columns.merge_spans(col("spans"))
    df = spark.createDataFrame(
        [(spans,) for spans in cases], "spans array<struct<start: int, end: int>>"
    )
    results = df.select(
        merged_col, columns.between_spans(lit([*range(50)]), merged_col)
    ).collect()
    for spans, (merged_spans, gaps) in zip(cases, results):
        covered = {pos for span in spans for pos in range(*span)}
        assert [pos for span in merged_spans for pos in range(*span)] == sorted(covered)
        assert all(
            prev.end < curr.start for prev, curr in itertools.pairwise(merged_spans)
        )
        assert (
            sum(gaps, []) == [pos for pos in range(50) if pos not in covered]
            and len(gaps) == len(merged_spans) + 1
        )


@given(st.lists(st.text(" \t\n\x0b\x1c\xa0aé", max_size=12), max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = tasks.Words(pa.array(["sliced off", *texts])[1:])
    assert words.phrases(words.bounds[:-1], words.bounds[1:]) == [
        " ".join(split_on_whitespace(t)).encode() for t in texts
    ]


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_by_group_keeps_each_group_in_one_batch(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in tasks.rebatch_by_group(table.to_batches(batch_size), "key")
    ]
    assert sum(batches, []) == sorted(keys)
    assert all(prev[-1] < curr[0] for prev, curr in itertools.pairwise(batches))


def test_slices_splits_texts_by_byte_size():
    texts = pa.array(["aaa", None, "aaa", "a" * 50, "a", "a"])
    assert list(tasks.slices(texts, max_bytes=5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_sample_respects_size_limit_and_excludes_conflicting_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (4, None),
        (5, 1),
    ]
    valid_labels = get_consistent_labels(
        create_df(spark, "doc_id bigint, toxic int", labels), "toxic"
    )
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (None, "e"), (4, None)]
    )
    assert_same_rows(
        sample_labelled_docs(docs, valid_labels, 10).select("text", "label"),
        [("a", True), ("", False)],
    )
    assert sample_labelled_docs(docs, valid_labels, 1).count() <= 1
