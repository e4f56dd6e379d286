"""Test line deduplication against a brute-force index of all runs of consecutive lines."""

import random

import pytest

from stationflow.llm import plans
from stationflow.llm.corpus import keyed_texts
from stationflow.llm.line_dedup import remove_repeated_lines, winnow
from tests.llm.support import (
    assert_handles_extra_columns_and_empty_input,
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    read_rows,
)
from tests.support import assert_same_rows


def reference_line_dedup(rows, min_lines=3, min_words=5):
    """Yield the document ID, deduplicated text, line count and removed line count for each row."""

    def iter_runs(text):
        lines = [
            (line_no, line.encode().strip())
            for line_no, line in enumerate((text or "").split("\n"))
        ]
        non_blank_lines = [line for line in lines if line[1]]
        for length in range(1, min_lines + 1):
            for start in range(len(non_blank_lines) - length + 1):
                line_numbers, content = zip(*non_blank_lines[start : start + length])
                if length == min_lines or len(b" ".join(content).split()) >= min_words:
                    yield content, line_numbers[0], line_numbers[-1] + 1

    first_seen = {}
    for doc_id, text in rows:
        for content, start, _ in iter_runs(text):
            first_seen[content] = min(
                first_seen.get(content, (rank(doc_id), start)), (rank(doc_id), start)
            )
    for doc_id, text in rows:
        duplicate_runs = [
            range(start, end)
            for content, start, end in iter_runs(text)
            if first_seen[content] < (rank(doc_id), start)
        ]
        removed, lines = {line_no for run in duplicate_runs for line_no in run}, (
            [] if text is None else text.split("\n")
        )
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, None if text is None else deduped_text, len(lines), len(removed)


def test_extends_matches_in_both_directions_and_keeps_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd\ne"),
        (2, "x\n\n  a\r\nb\n\nc\nd\ne\n\ny"),
        (3, "a\nb\nz\nd\ne"),
        (4, "p\nq\nr\n-\np\nq\nr"),
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_runs.start", "removed_runs.end"),
        [
            (*rows[0], [], []),
            (2, "x\n\n\ny", [2], [8]),
            (*rows[2], [], []),
            (4, "p\nq\nr\n-", [4], [7]),
        ],
    )


def test_removes_one_or_two_line_duplicates_that_meet_min_words(spark):
    paragraph = generate_text("paragraph", 125)
    story = generate_text("story", 680)
    first_text = f"Title\n{paragraph}\na b c\nd e\nf g h i j\nk l m n\no p\nq r"
    cases = [
        (first_text, first_text),
        (f"before\n{paragraph}\nafter", "before\nafter"),
        (f"Title\n\n{paragraph}\nend", "end"),
        ("x\na b c\nd e\ny", "x\ny"),
        ("f g h i j\nz\nk l m n", "z\nk l m n"),
        ("o p\nq r", "o p\nq r"),
        (story, story),
        (story, ""),
        ("s t u v w\n-\ns t u v w", "s t u v w\n-"),
    ]
    texts, expected_texts = zip(*cases)
    deduped_df = remove_repeated_lines(documents(spark, list(enumerate(texts))))
    assert_same_rows(
        deduped_df.select("doc_id", "text"), list(enumerate(expected_texts))
    )


@pytest.mark.parametrize("min_lines, gram_lines", [(3, 2), (7, 2), (4, 1), (1, 1)])
def test_winnowing_finds_all_duplicate_runs(spark, min_lines, gram_lines):
    rng = random.Random(min_lines)
    lines = [
        "a",
        " a",
        "b",
        "c\r",
        "",
        " ",
        *map(str, range(30 if min_lines == 1 else 8 - min_lines)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(50))))
        for doc_id in range(60)
    ]
    rows += [(70, "same\n" * 20_000), *make_edge_case_rows()]
    result = remove_repeated_lines(documents(spark, rows), min_lines, gram_lines)
    assert_same_rows(
        result.drop("removed_runs"), list(reference_line_dedup(rows, min_lines))
    )


def test_winnowing_selects_about_two_ngrams_per_window(spark):
    texts = keyed_texts(documents(spark, [(1, "\n".join(map(str, range(5_000))))]))
    assert winnow(texts, min_lines=10, gram_lines=2).count() == pytest.approx(
        5_000 * 2 / 10, rel=0.1
    )


def test_plan_matches_reference_on_sample_corpus(spark, small_dir):
    result = plans.line_dedup(spark, small_dir).select(
        "doc_id", "text", "n_lines", "n_removed_lines"
    )
    assert_same_rows(
        result,
        list(reference_line_dedup(read_rows(small_dir, "documents", "doc_id", "text"))),
    )


def test_handles_edge_case_tables_and_rejects_invalid_config(spark):
    assert_handles_extra_columns_and_empty_input(spark, remove_repeated_lines)
    with pytest.raises(ValueError, match="gram_lines"):
        remove_repeated_lines(documents(spark, []), min_lines=1)
