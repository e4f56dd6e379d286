"""Small test corpora and assertion helpers. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from stationflow.llm.tables import SCHEMAS
from tests.support import assert_same_rows, create_df, write_parquet

# The operators' output and intermediate column names, in varying case, plus names that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "rank variant row start end n_words N_HIT Score kept spans labels matches passages item_ids fingerprint runs "
    "removed lot label count col x _rank a.b odd`name n_lines base_failed contaminated n_removed_lines route ids"
).split()


def generate_text(seed, num_words, vocabulary=5_000):
    """Generate deterministic random text. Different seeds are unlikely to produce the same word sequence."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def _make_word(word_id):
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[i % 5]
        for i, digit in enumerate(str(word_id))
    )


def make_edge_case_rows(long_words=30_000):
    """Build rows with nulls, blanks, unusual whitespace and Unicode, long text, duplicate rows and duplicate IDs."""
    duplicate_text = f"{generate_text('first line', 20)}\n{generate_text('second line', 20)}\n{generate_text('third line', 20)}"
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (
            9005,
            "ÉA É\xa0b \u212aelvin İx \U0001f6b2 a\x00b c\x1fd \x85 e\u2028f  g\n\n h ",
        ),
        (9006, generate_text("long", long_words)),
        (9007, "x" * 70_000),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9008, f"another text of this id\n{duplicate_text}"),
        (None, f"{duplicate_text}\nwithout an id"),
        (None, None),
        (-(2**62), generate_text("least id", 60)),
    ]


def documents(spark, rows):
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(docs):
    return docs.select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_handles_extra_columns_and_empty_input(spark, operator, keeps_columns=True):
    """Assert that extra columns do not affect results and that empty input gives empty output with the same schema.

    With ``keeps_columns``, extra columns must pass through unchanged unless an output column replaces them.
    """
    docs = documents(spark, make_edge_case_rows(long_words=100))
    baseline = operator(docs)
    actual = operator(with_conflicting_columns(docs)).toArrow()
    assert_same_rows(actual.select(baseline.columns), baseline)
    extra_columns = [
        name
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in baseline.columns and keeps_columns
    ]
    assert sorted(actual.column_names) == sorted(baseline.columns + extra_columns)
    assert all(set(actual[name].to_pylist()) == {name} for name in extra_columns)

    empty_result = operator(documents(spark, []))
    assert empty_result.collect() == [] and empty_result.dtypes == baseline.dtypes


def assert_no_python_udf_or_shuffle(result, capsys):
    capsys.readouterr()
    result.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def split_on_whitespace(text):
    return [word.decode() for word in (text or "").encode().split()]


def split_normalized_words(text):
    lowercased = (text or "").encode().lower().decode()
    return split_on_whitespace(
        "".join(c if c.isalnum() or not c.isascii() else " " for c in lowercased)
    )


def rank(doc_id):
    return float("inf") if doc_id is None else doc_id


def read_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(folder, **tables):
    """Write every corpus table to ``folder`` as Parquet and return the path. Tables not provided are empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(Path(folder) / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def assert_matches_sql(result, data_dir, sql):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    actual = result.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
