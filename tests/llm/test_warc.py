"""Tests for WARC round trips and capture assembly from hand-written records. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime
from itertools import islice, repeat

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col, lit

from stationflow.llm import plans, warc
from stationflow.llm.corpus import settle
from stationflow.llm.tables import SCHEMAS
from stationflow.llm.warc import assemble_captures, read_records, write_archives
from stationflow.llm.warc_records import (
    CorruptArchiveError,
    decode_records,
    encode_record,
)
from tests.llm.support import generate_text, read_rows, write_corpus
from tests.support import assert_same_rows, create_df

RECORD_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\0é\U0001f6b2"
EDGE_CASE_PAGES = [
    (9001, "http://a.example/1", "same"),
    (9003, "http://a.example/3", "same"),
    (9002, None, "same"),
    (None, "http://a.example/none", "same"),
    (9004, "http://a.example/é \r\nWARC-Type: injected", None),
    (9005, "", ""),
    (9006, "http://a.example/6", RECORD_LIKE_PAYLOAD),
    (9007, "http://a.example/7", generate_text("long", 400_000)),
    (9008, "http://a.example/8", "twice"),
    (9008, "http://a.example/8", "twice"),
]


def _expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    canonical_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads, key=lambda page: page[0] or -1)
    }
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        yield page_id, len(payload), digest, *type_and_ref, True


def _build_record(record_type, record_id, block=b"", **fields):
    headers = {f"WARC-{key.replace('_', '-')}": value for key, value in fields.items()}
    content_type = (
        "application/warc-fields" if record_type == "metadata" else "application/http"
    )
    return encode_record(
        {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "Content-Type": content_type,
            **headers,
        },
        block,
    )


def test_every_page_round_trips_as_response_or_revisit(spark, small_dir, tmp_path):
    pages = EDGE_CASE_PAGES + read_rows(small_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        plans.warc_captures(spark, write_corpus(tmp_path, pages=pages)),
        list(_expected_records(pages)),
    )


def test_payloads_are_in_captures_but_not_in_materialized_intermediates(
    spark, tmp_path, monkeypatch
):
    def spy(func, results):
        def wrapper(df):
            results.append(func(df))
            return results[-1]

        return wrapper

    intermediate_dfs, capture_dfs = [], []
    monkeypatch.setattr(warc, "settle", spy(settle, intermediate_dfs))
    monkeypatch.setattr(plans, "assemble_captures", spy(assemble_captures, capture_dfs))
    plans.warc_captures(
        spark,
        write_corpus(
            tmp_path, pages=[(n, "http://a.example/", "the body") for n in (1, 2)]
        ),
    )
    payloads_df = capture_dfs[0].selectExpr(
        "string(response.payload) AS own", "string(original.response.payload) AS other"
    )
    assert_same_rows(payloads_df, [("the body", None), ("", "the body")])
    assert intermediate_dfs and not any(
        "the body" in str(df.collect()) for df in intermediate_dfs
    )


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert plans.warc_captures(spark, write_corpus(tmp_path)).collect() == []


def test_payloads_round_trip_losslessly_through_standard_warc_files(spark, tmp_path):
    tied_pages = [(1, "http://a.example/x", "tie"), (1, "http://a.example/y", "tie")]
    conflicting_columns = dict.fromkeys(
        ["payload", "content", "identity", "stored", "n"], lit(0)
    )
    pages_df = (
        create_df(spark, SCHEMAS["pages"], EDGE_CASE_PAGES + tied_pages)
        .withColumns(conflicting_columns)
        .coalesce(1)
    )
    write_archives(
        pages_df,
        str(tmp_path / "out"),
        datetime(2025, 3, 10, 8, tzinfo=UTC),
        4,
        pages_per_archive=5,
    )

    captures_df = assemble_captures(read_records(spark, str(tmp_path / "out")))
    actual_df = captures_df.select(
        col("metadata")["page-id"].cast("long"),
        coalesce("original.response.payload", "response.payload").cast("string"),
        col("response.record_type") == "revisit",
        "request.date",
    )
    revisit_ids = (9001, 9002, None)
    expected = [
        (n, html or "", n in revisit_ids, "2025-03-10T08:00:00Z")
        for n, _, html in EDGE_CASE_PAGES + tied_pages
    ]
    assert_same_rows(actual_df, expected)

    archives = sorted((tmp_path / "out").glob("*.warc.gz"))
    remaining = b"".join(archive.read_bytes() for archive in archives)
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert len(archives) == 3 and len(members) == 3 * len(expected)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_stores_one_response_for_pages_with_same_id_and_payload(spark, tmp_path):
    pages = [(1, f"http://a.example/{name}", "tie") for name in "xyz"]
    result_df = plans.warc_captures(spark, write_corpus(tmp_path, pages=pages)).select(
        "record_type", "refers_to"
    )
    assert_same_rows(result_df, [("response", None), ("revisit", 1), ("revisit", 1)])


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    first_records = [
        _build_record("warcinfo", "info"),
        _build_record("metadata", "m1", b"via: seed\r\n", Concurrent_To="r1"),
        _build_record(
            "response", "r2", b"HTTP/1.1 404\r\n\r\ngone", Concurrent_To="q2"
        ),
        _build_record("request", "q1", Concurrent_To="r1"),
        _build_record("request", "q1", Concurrent_To="r1"),
        _build_record("request", "unanswered", Concurrent_To="lost"),
        _build_record("revisit", "r4", Refers_To="lost"),
    ]
    second_records = [
        _build_record("revisit", "r3", Refers_To="r1"),
        _build_record("response", "r1", b"HTTP/1.1 200\r\n\r\nhello"),
        _build_record("request", "q2"),
        _build_record("metadata", "m2", b"hops: 2\r\n", Concurrent_To="q2"),
        _build_record("metadata", "m3", b"lang: en\r\n", Concurrent_To="q1"),
    ]
    (tmp_path / "first.warc.gz").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc").write_bytes(gzip.decompress(b"".join(second_records)))
    captures_df = assemble_captures(read_records(spark, str(tmp_path))).selectExpr(
        "response.record_id",
        "request.record_id",
        "string(response.payload)",
        "metadata",
        "original.response.record_id",
    )
    assert sorted(map(tuple, captures_df.collect())) == [
        ("r1", "q1", "hello", {"via": "seed", "lang": "en"}, None),
        ("r2", "q2", "gone", {"hops": "2"}, None),
        ("r3", None, "", None, "r1"),
        ("r4", None, "", None, None),
    ]


def test_decodes_folded_repeated_and_mixed_case_headers():
    record = b"WARC/1.0\r\nwarc-concurrent-to: <a>\r\nWARC-Concurrent-To:<b>\r\n\tc\r\n"
    record += b"CONTENT-LENGTH: 1\r\n\r\nx\r\n\r\n"
    assert list(decode_records([record])) == [
        ({"warc-concurrent-to": ["<a>", "<b> c"], "content-length": ["1"]}, b"x")
    ]


def test_decodes_lazily_across_arbitrary_chunk_boundaries():
    record = gzip.decompress(
        _build_record("response", "r", RECORD_LIKE_PAYLOAD.encode())
    )
    expected = list(decode_records([record]))
    assert all(
        list(decode_records([record[:offset], b"", record[offset:]])) == expected
        for offset in range(len(record))
    )
    assert list(islice(decode_records(repeat(record)), 3)) == 3 * expected


def test_reads_binary_payloads_from_archives_exceeding_max_length(spark, tmp_path):
    rng = random.Random(5)
    parts = [
        b"WARC/1.",
        b"WARC/1",
        b"WWARC/",
        b"\r\n\r\n",
        b"\xef\xbb\xbf",
        b"\x1f\x8b",
        b"\xff\0",
    ]
    payloads = {
        f"r{n}": b"".join(rng.choices(parts, k=n * 20)) + rng.randbytes(n * 50)
        for n in range(60)
    }
    records = [
        _build_record("response", record_id, b"HTTP/1.1 200\r\n\r\n" + payload)
        for record_id, payload in payloads.items()
    ]
    (tmp_path / "many members.warc.gz").write_bytes(b"".join(records[::2]))
    (tmp_path / "one member.warc.gz").write_bytes(
        gzip.compress(gzip.decompress(b"".join(records[1::2])))
    )
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    try:
        assert (
            dict(
                read_records(spark, str(tmp_path))
                .select("record_id", "payload")
                .collect()
            )
            == payloads
        )
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    valid_record = _build_record("response", "r", b"HTTP/1.1 200\r\n\r\nhello")
    for corrupt_record in (
        valid_record[:-12],
        gzip.decompress(valid_record)[:-8],
        b"<html>",
        b"WARC/1.1\r\n\r\n",
    ):
        with pytest.raises(CorruptArchiveError):
            list(decode_records([corrupt_record]))
    archives = {
        "cut.warc.gz": valid_record[:-12],
        "cut_later.warc.gz": valid_record + valid_record[:-12],
        "wrong_checksum.warc.gz": valid_record[:-8] + bytes(4) + valid_record[-4:],
        "short_block.warc.gz": gzip.compress(gzip.decompress(valid_record)[:-8]),
        "negative_length.warc": b"WARC/1.1\r\nContent-Length: -1\r\n\r\n",
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
        with pytest.raises((PySparkException, Py4JJavaError), match=name):
            read_records(spark, str(tmp_path / name)).collect()
