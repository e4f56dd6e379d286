"""Test the license scan against a brute-force search at every word position. All inputs are synthetic."""

import random

import pytest

from stationflow.llm import plans
from stationflow.llm.license_templates import TEMPLATES, Template
from stationflow.llm.licenses import inverse_document_frequencies, scan_licenses
from tests.llm.support import (
    assert_handles_extra_columns_and_empty_input,
    assert_no_python_udf_or_shuffle,
    split_normalized_words,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows

LICENSE_NAMES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
BSD_TEXT = next(
    template.wording
    for template in TEMPLATES
    if template.label == "bsd" and template.key_phrases
)


def _expected_base_columns(doc_id, text):
    words = tuple(split_normalized_words(text))
    positions = range(len(words))
    matches = [
        (pos, label)
        for name, label in LICENSE_NAMES.items()
        for pos in positions
        if words[pos : pos + len(name)] == name
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_every_occurrence_of_base_license_names(spark, small_dir, tmp_path):
    rng = random.Random(2)
    fragments = [
        "MIT",
        "mit",
        "MİT",
        "license",
        "LICENSE,",
        "licenses",
        "Apache",
        "general",
        "Public\n",
        "_",
        "é",
        "mit-",
    ]
    rows = [
        (20_000 + n, " ".join(rng.choices(fragments, k=n % 25))) for n in range(300)
    ]
    rows += [
        (30_000, "MIT license " * 20_000),
        *make_edge_case_rows(),
        *read_rows(small_dir, "documents", "doc_id", "text"),
    ]
    result = plans.license_scan(
        spark,
        write_corpus(tmp_path, documents=[(*row, None, None, None) for row in rows]),
    )
    result = result.collect()
    assert_same_rows(
        [row[:6] for row in result], [_expected_base_columns(*row) for row in rows]
    )
    for row in result:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_matches_every_template_at_correct_offset(spark):
    rows = [
        (i, f"{generate_text(i, i)} {template.wording}. {generate_text(0, 9)}")
        for i, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        template = TEMPLATES[row.doc_id]
        assert (row.doc_id, template.label, template.base, 1) in row.matches


def test_matching_tolerates_comment_markers_and_edits_but_requires_key_phrases(spark):
    expected_labels = {
        " * " + BSD_TEXT.upper().replace(", ", ",\n * "): ["bsd"],
        BSD_TEXT.replace("provided that", "as long as").replace(
            "and use", "and any use"
        ): ["bsd"],
        BSD_TEXT.removeprefix("Redistribution and "): ["bsd"],
        BSD_TEXT.replace("are permitted", "are not permitted"): [],
        " ".join(reversed(BSD_TEXT.split())): [],
        "source and binary forms are permitted": [],
        "GNU Lesser General Public License": ["gpl", "lgpl"],
    }
    scanned = scan_licenses(
        documents(spark, list(enumerate(expected_labels)))
    ).collect()
    assert {row.text: row.labels for row in scanned} == expected_labels
    assert scanned[0].score == 1 and 0.7 <= scanned[1].score < 1


def test_idf_uses_document_frequency_and_weights_score(spark):
    rows = [
        (1, "use use the work freely"),
        (2, "the"),
        (2, "the"),
        (3, None),
        (4, "use my work freely"),
    ]
    docs = documents(spark, rows)
    idf = inverse_document_frequencies(docs, {"the", "use", "work", "freely", "absent"})
    assert idf["absent"] > idf["use"] == idf["work"] > idf["the"] > 0
    scanned = scan_licenses(
        docs, [Template("own", "use the work freely", ("work freely",))]
    ).collect()
    assert scanned[-1].score == pytest.approx(
        3 * idf["use"] / (3 * idf["use"] + idf["the"]), abs=1e-6
    )


def test_handles_edge_case_tables_and_avoids_python_udfs_and_shuffles(spark, capsys):
    assert_handles_extra_columns_and_empty_input(spark, scan_licenses)
    assert_no_python_udf_or_shuffle(scan_licenses(documents(spark, [(1, "a")])), capsys)
