"""Tests for message decoding. The malformed payloads are synthetic."""

import json
from datetime import datetime

from stationflow import schemas
from stationflow.feed import decode
from stationflow.operators.json_fields import flatten_json
from tests.support import assert_same_rows, create_df, build_message_log, snapshot

GOOD_KEY, GOOD_VALUE = snapshot("A", 0, 5)


def _collect_in_order(decoded_df, *columns):
    rows = decoded_df.orderBy("msg_offset", "msg_partition").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def _create_messages_df(spark, payloads):
    return create_df(spark, schemas.MESSAGES, build_message_log(payloads))


def test_counts_are_null_unless_valid_int32(spark):
    cases = {
        "5": 5,
        '"5"': 5,
        '" +5 "': 5,
        "-3": -3,
        '"007"': 7,
        "2147483647": 2147483647,
    }
    cases |= dict.fromkeys(
        [
            "2147483648",
            "3.9",
            "5.0",
            "1e2",
            '""',
            '"abc"',
            "true",
            "null",
            '"5\\n"',
            '"\\t5"',
            '"٥"',
            "[5]",
        ]
    )
    values = [
        f'{{"TOT_PRK_CNT": {text}, "TOT_RACK_CNT": 9}}'.encode() for text in cases
    ]
    decoded_df = decode.snapshots(
        _create_messages_df(spark, [(GOOD_KEY, value) for value in values])
    )
    assert _collect_in_order(decoded_df, "tot_prk_cnt", "tot_rack_cnt") == [
        (count, 9) for count in cases.values()
    ]


def test_oversized_number_does_not_affect_other_fields(spark):
    value = f'{{"STT_NM": "a 1.0, b", "TOT_RACK_CNT": {"7" * 1_200}, "TOT_PRK_CNT": 3}}'.encode()
    decoded_df = decode.snapshots(_create_messages_df(spark, [(GOOD_KEY, value)]))
    assert _collect_in_order(decoded_df, "stt_nm", "tot_rack_cnt", "tot_prk_cnt") == [
        ("a 1.0, b", None, 3)
    ]


def test_strings_are_unescaped_and_other_types_keep_raw_json(spark):
    cases = {
        r'" a\né "': " a\né ",
        '""': "",
        "12": "12",
        "true": "true",
        '{"x":[1]}': '{"x":[1]}',
        "null": None,
        r'"a \\\": 1.50, b"': 'a \\": 1.50, b',
    }
    raw_literals = [
        "0.00001",
        "37.12345678901234567890",
        "1.50",
        "-0",
        "1E+2",
        "9" * 1_200,
        '{"x":[0.10,"1e5",2]}',
    ]
    cases |= {literal: literal for literal in raw_literals}
    decoded_df = decode.snapshots(
        _create_messages_df(
            spark, [(GOOD_KEY, f'{{"STT_NM": {text}}}'.encode()) for text in cases]
        )
    )
    assert _collect_in_order(decoded_df, "stt_nm") == list(cases.values())


def test_key_decoding_is_independent_of_json_formatting(spark):
    stations = [
        "DK-1",
        "",
        "_",
        " padded ",
        'say "hi"',
        "back\\slash",
        "é",
        "tab\t",
        7,
        None,
    ]
    timestamps = [
        "2025-03-10 08:00:00",
        "2025-02-30 08:00:00",
        "2025:03:10-08-00 00",
        " 2025-3-10 08:00:00",
        "",
    ]
    keys = [
        {"STT_ID": station, "CRT_DTTM": timestamp}
        for station in stations
        for timestamp in timestamps
    ]

    def decode_keys(**json_options):
        payloads = [
            (json.dumps(key, ensure_ascii=False, **json_options).encode(), None)
            for key in keys
        ]
        return _collect_in_order(
            decode.with_key(_create_messages_df(spark, payloads)),
            "stt_id",
            "crt_dttm",
            "key_fault",
        )

    default_format_rows = decode_keys()
    assert default_format_rows[0] == ("DK-1", datetime(2025, 3, 10, 8), None)
    assert default_format_rows == decode_keys(sort_keys=True, indent=1)


def test_timestamp_in_dst_gap_is_preserved(spark):
    key = b'{"STT_ID": "A", "CRT_DTTM": "2025-03-09 02:30:00"}'
    decoded_df = decode.observations(_create_messages_df(spark, [(key, GOOD_VALUE)]))
    assert decoded_df.first().crt_dttm == datetime(2025, 3, 9, 2, 30)


def test_invalid_messages_retain_raw_bytes_and_report_first_error(spark):
    invalid_payloads = [
        None,
        b"",
        b"[]",
        b"null",
        GOOD_KEY[:-1],
        GOOD_KEY + b"}",
        GOOD_KEY + b" x",
        GOOD_KEY * 2,
    ]
    invalid_payloads += [
        GOOD_KEY + b"," + GOOD_KEY,
        b"[" + GOOD_KEY + b"]",
        GOOD_KEY.replace(b'"', b"'"),
        b'{"a": "\xff"}',
        b'{"a": NaN}',
        b'{"a": 1.5, 2: 3}',
        b'{"a": 1.5, "b": 01}',
        b'{"a": 1.}',
        GOOD_KEY + b'],"end":true}',
        GOOD_KEY + b'],"more":[{}',
        GOOD_KEY + b'],"values":[' + GOOD_KEY,
        GOOD_KEY + b']},"more":{"values":[{}',
    ]
    cases = [(key, None, "bad_key", True) for key in invalid_payloads]
    cases += [(GOOD_KEY, value, "bad_value", False) for value in invalid_payloads]
    cases += [
        (GOOD_KEY.lower(), GOOD_VALUE, "bad_time", True),
        (GOOD_KEY.replace(b"03-10", b"02-30"), None, "bad_time", True),
        (snapshot(None, 0, 5)[0], None, "no_station", True),
        (*snapshot("A", 0, "many"), "bad_count", False),
    ]
    messages_df = _create_messages_df(
        spark, [case[:2] for case in cases] + [snapshot("", 0, 0), snapshot("A", 0, -1)]
    )
    assert (
        _collect_in_order(
            decode.faulty_messages(messages_df),
            "msg_key",
            "msg_value",
            "reason",
            "rejected",
        )
        == cases
    )


def test_deduplication_keeps_latest_message_even_with_nulls(spark):
    messages_df = _create_messages_df(
        spark,
        [
            snapshot("A", 0, 9),
            snapshot("a", 0, 1),
            snapshot("A", 0, 7),
            (GOOD_KEY, None),
        ],
    )
    deduplicated_df = decode.observations(messages_df).select(
        "stt_id", "stt_nm", "tot_prk_cnt", "copy_cnt"
    )
    assert_same_rows(deduplicated_df, [("A", None, None, 3), ("a", "Pier", 1, 1)])


def test_profiles_are_flattened_field_by_field(spark):
    cases = {
        b'{"name": "Ann", "address": {"country": "X", "city": "Y"}, "age": " 30"}': (
            "Ann",
            "X",
            "Y",
            30,
        ),
        b'{"name": 1, "address": "{\\"city\\": \\"Y\\"}", "age": 30.5, "city": "Z"}': (
            "1",
            None,
            None,
            None,
        ),
        b'{"NAME": "Ann", "address": {"city": null, "country": ""}}': (
            None,
            "",
            None,
            None,
        ),
        b'{"name": "Ann", "address": {"city": "Y"}, "age": ': (None, None, None, None),
    }
    assert_same_rows(
        decode.persons(_create_messages_df(spark, [(None, value) for value in cases])),
        list(cases.values()),
    )


def test_flatten_json_extracts_nested_paths(spark):
    bodies = [
        b'{"a": {"b": {"c": 4}}}',
        b'{"a": {"b": {"c": 0.00040}}}',
        b'{"a": {"b": 4}}',
    ]
    df = create_df(spark, "body binary", [(body,) for body in bodies])
    assert_same_rows(
        flatten_json(df, "body", {"c": "a.b.c"}).select("c"),
        [("4",), ("0.00040",), (None,)],
    )
