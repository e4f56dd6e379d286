"""Test the corpus pipeline, where each stage consumes the output of the previous one."""

import pytest

import corpus_pipeline
from stationflow.llm.__main__ import PLANS, main
from stationflow.llm.tables import SCHEMAS
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_simhash import reference_simhash_groups
from tests.support import Crash, assert_same_rows, create_df, to_sorted_rows

SHARED_PASSAGE = "\n".join(generate_text(f"line {i}", 20) for i in range(3))
TEXTS = {
    1: f"{generate_text(1, 60)}\n{SHARED_PASSAGE}",
    2: "too short",
    3: generate_text(3, 60).replace(" ", " | "),
    4: f"{SHARED_PASSAGE}\n{generate_text(4, 60)}",
    5: SHARED_PASSAGE,
    6: generate_text(6, 2_000),
    7: f"{generate_text(6, 2_000)} more",
    8: f"{generate_text(8, 60)} {generate_text('question', 12).upper()}",
    9: generate_text(9, 60).replace(" ", " # "),
    10: generate_text(10, 60).replace(" ", " * "),
}


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("story"),
        documents=[
            (doc_id, text, "en", None, len(text)) for doc_id, text in TEXTS.items()
        ],
        labels=[(1, 1, 0), (6, 1, 0), (9, 0, 0), (10, 0, 0)],
        benchmark=[(1, generate_text("question", 12))],
    )


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, story_dir):
    docs = spark.read.parquet(f"{story_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, story_dir)
        assert result.dtypes == docs.dtypes
        rows = to_sorted_rows(result)
        docs = create_df(spark, SCHEMAS["documents"], rows)
        ids_by_stage.append([row[0] for row in rows])
    assert ids_by_stage == [
        [1, 4, 5, 6, 7, 8],
        [1, 4, 6, 7, 8],
        [1, 4, 6, 8],
        [1, 4, 6],
    ]
    expected_texts = {1: TEXTS[1], 4: generate_text(4, 60), 6: TEXTS[6]}
    assert rows == [
        (doc_id, text, "en", None, len(text)) for doc_id, text in expected_texts.items()
    ]

    _, pack = corpus_pipeline.STAGES[-1]
    assert_same_rows(
        corpus_pipeline.run(spark, story_dir), pack(spark, docs, story_dir)
    )


def test_dedup_stages_match_reference_on_sample_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    line_deduped_df = corpus_pipeline.cut_repeated_lines(spark, docs, small_dir).select(
        "doc_id", "text"
    )
    assert_same_rows(
        line_deduped_df,
        [
            (doc_id, text)
            for doc_id, text, *_ in reference_line_dedup(rows)
            if text.strip()
        ],
    )
    near_deduped_df = corpus_pipeline.keep_one_of_near_duplicates(
        spark, docs, small_dir
    ).select("doc_id")
    assert_same_rows(
        near_deduped_df,
        list({(min_doc_id,) for *_, min_doc_id in reference_simhash_groups(rows)}),
    )


@pytest.mark.parametrize(
    "name, gone",
    [
        ("quality_rules", [9001, 9002, 9003, 9004, 9005, 9007, None]),
        ("line_dedup", []),
        ("simhash_near_dedup", [9002, 9003, 9008, 9008, None, None]),
        ("benchmark_decontamination", []),
        ("packing", []),
    ],
)
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, story_dir, name, gone
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(*row, None, None, None) for row in make_edge_case_rows()]
    result = stage(
        spark,
        with_conflicting_columns(create_df(spark, SCHEMAS["documents"], rows)),
        story_dir,
    )
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.columns == corpus_pipeline.DOCUMENT_COLUMNS
    assert_same_rows(
        to_sorted_rows(result.select("doc_id")) + [(doc_id,) for doc_id in gone],
        [row[:1] for row in rows],
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, story_dir, tmp_path, monkeypatch
):
    def crash(*_):
        raise Crash

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", corpus_pipeline.drop_contaminated), ("second", crash)],
    )
    with pytest.raises(Crash):
        corpus_pipeline.run_stages(spark, story_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", crash), ("second", lambda _, docs, __: docs)],
    )
    result = spark.read.parquet(
        corpus_pipeline.run_stages(spark, story_dir, str(tmp_path))
    )
    assert {row.doc_id for row in result.collect()} == TEXTS.keys() - {8}


@pytest.mark.parametrize("plan", PLANS)
def test_cli_runs_every_plan_on_empty_tables(spark, tmp_path, plan):
    main([plan, write_corpus(tmp_path), str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).isEmpty()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
