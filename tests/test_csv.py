import csv
import io
import random

from stationflow import schemas
from stationflow.operators.csv_records import parse_csv_records
from stationflow.sources.files import read_csv, write_csv
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, create_df

FILES_SCHEMA = "file_id bigint, file_text string"


def test_parses_stdlib_csv_writer_output(spark):
    rng = random.Random(1)
    files, expected = [], []
    for file_id, line_terminator in enumerate(["\n", "\r\n"] * 5):
        tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "é", "#"]
        records = [
            (company_id, "".join(rng.choices(tokens, k=rng.randrange(7))))
            for company_id in range(30)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(
            [("company_id", "industry"), *records]
        )
        files.append((file_id, buffer.getvalue()))
        expected += [
            (file_id, company_id, industry or None, False)
            for company_id, industry in records
        ]
    assert_same_rows(
        parse_csv_records(
            create_df(spark, FILES_SCHEMA, files), schemas.COMPANY_INDUSTRIES
        ).drop("record"),
        expected,
    )


def test_long_quoted_field_is_parsed_intact(spark):
    industry = 'say "hi",\n' * 100_000
    text = 'company_id,industry\n1,"' + industry.replace('"', '""') + '"\n'
    records_df = parse_csv_records(
        create_df(spark, FILES_SCHEMA, [(1, text)]), schemas.COMPANY_INDUSTRIES
    )
    assert records_df.first().industry == industry


def test_malformed_records_retain_parseable_fields(spark):
    text = "header\n1,2,3,\n1,2\n1,2,3,,5\nx,2,3,\n1, 2,3,\n1,2,3,noon\n"
    records_df = parse_csv_records(
        create_df(spark, FILES_SCHEMA, [(9, text)]), schemas.EMPLOYEE_COUNTS
    )
    assert [
        tuple(row) for row in records_df.drop("file_id", "time_recorded").collect()
    ] == [
        (1, 2, 3, False, "1,2,3,"),
        (1, 2, None, True, "1,2"),
        (1, 2, 3, True, "1,2,3,,5"),
        (None, 2, 3, True, "x,2,3,"),
        (1, None, 3, True, "1, 2,3,"),
        (1, 2, 3, True, "1,2,3,noon"),
    ]


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    for name, field, is_split in [
        ("flat", 'a ""b"", c', True),
        ("spanning", "a\nb", False),
    ]:
        (tmp_path / name).write_text(
            "job_id,skill_abr\n"
            + "".join(f'{job_id},"{field}"\n' for job_id in range(900))
        )
        df = read_csv(session, str(tmp_path / name), schemas.JOB_SKILLS)
        assert (df.rdd.getNumPartitions() > 1) == is_split
        assert_same_rows(
            df, [(job_id, field.replace('""', '"')) for job_id in range(900)]
        )


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    tables = generate_edge_case_tables()
    for name in ("employee_counts", "company_industries", "job_skills", "skills"):
        write_csv(
            create_df(spark, schemas.TABLES[name], tables[name]), str(tmp_path / name)
        )
        assert_same_rows(
            read_csv(spark, str(tmp_path / name), schemas.TABLES[name]), tables[name]
        )
