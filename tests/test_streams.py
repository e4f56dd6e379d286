"""Tests for the remaining streaming jobs, covering more micro-batches than a replay uses and batch redelivery."""

import re
from itertools import pairwise

import pytest

from stationflow import schemas
from stationflow.plans import streams, streams_sql
from stationflow.plans.shared_sql import DECODED_CTES
from stationflow.sources.broker import (
    SERVERS_CONFIG_KEY,
    TOPIC_CONFIG_KEY,
    Subscription,
    as_messages,
)
from stationflow.sources.replay import Replay
from stationflow.sources.tables import empty_dataframe, read_table, read_tables
from stationflow.streaming import boards
from stationflow.streaming.outcomes import ForecastOutcomes
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    create_df,
    build_message_log,
    timestamp_at,
    to_sorted_rows,
    snapshot,
    write_tables,
)

TABLES = generate_edge_case_tables()


def _create_micro_batches(spark, table_name, num_batches):
    messages = sorted(
        TABLES[table_name], key=lambda message: (message[5], message[3], message[4])
    )
    boundaries = [len(messages) * i // num_batches for i in range(num_batches + 1)]
    return [
        create_df(spark, schemas.MESSAGES, messages[start:end])
        for start, end in pairwise(boundaries)
    ]


@pytest.mark.parametrize("request_batch", [0, 2])
def test_outcomes_are_independent_of_request_and_reading_arrival_order(
    spark, workspace, odd_dir, request_batch
):
    requests_df, *input_dfs = read_tables(
        spark, odd_dir, "forecast_requests", "prior_hourly_stats", "holiday_calendar"
    )
    outcomes = ForecastOutcomes(workspace, *input_dfs)
    for batch_id, messages_df in enumerate(
        _create_micro_batches(spark, "station_messages", 3)
    ):
        outcomes.process(
            messages_df,
            batch_id,
            requests_df if batch_id == request_batch else requests_df.limit(0),
        )
    assert_matches_sql(outcomes.read(), odd_dir, streams_sql.STREAM_FORECAST_OUTCOMES)


def test_requests_for_future_hours_are_excluded_from_pending_state(
    spark, workspace, empty_dir
):
    outcomes = ForecastOutcomes(
        workspace,
        *read_tables(spark, empty_dir, "prior_hourly_stats", "holiday_calendar"),
    )
    requests = [
        (at, timestamp_at(0), "A", timestamp_at(at), None, None)
        for at in (900, 3_600, 90_000)
    ]
    messages = build_message_log(
        [snapshot("A", *poll) for poll in [(0, 9), (3_590, 1), (3_600, 2)]]
    )
    outcomes.process(
        create_df(spark, schemas.MESSAGES, messages[:1]),
        0,
        create_df(spark, schemas.FORECAST_REQUESTS, requests),
    )
    assert_same_rows(outcomes.table.pending_before(1).select("request_id"), [(900,)])
    outcomes.process(create_df(spark, schemas.MESSAGES, messages[1:]), 1)
    assert outcomes.table.pending_before(2).isEmpty()
    assert_same_rows(
        outcomes.read().select("request_id", "actual_prk_cnt"),
        [(900, None), (3_600, 2), (90_000, None)],
    )


def test_subscription_respects_batch_limit_and_skips_offset_gaps(
    spark, tiny_dir, caplog
):
    caplog.set_level("INFO", "stationflow")
    lake_df = streams.stream_broker_subscription(spark, tiny_dir, batch_limit=600)
    assert_matches_sql(lake_df, tiny_dir, streams_sql.STREAM_RENT_RETURN)
    batch_sizes = [
        int(size) for size in re.findall(r"batch \d+: (\d+) messages", caplog.text)
    ]
    received_count, skipped_count = map(
        int,
        re.search(
            r"(\d+) messages received, (\d+) offsets skipped", caplog.text
        ).groups(),
    )
    assert (
        max(batch_sizes) <= 600 < sum(batch_sizes) == received_count
        and skipped_count > 0
    )
    assert "names no broker" in caplog.text


def test_invalid_uploaded_records_are_quarantined(spark, workspace):
    skill_counts = boards.SkillCounts(
        workspace,
        empty_dataframe(spark, schemas.JOB_SKILLS),
        create_df(spark, schemas.SKILLS, [("AA", "Rowing")]),
    )
    for _ in range(2):
        skill_counts.process(
            create_df(
                spark,
                "file_id bigint, file_text string",
                [(7, "header\n1,AA\n,AA\n2,AA,more\n")],
            ),
            0,
        )
    assert_same_rows(skill_counts.read(), [("Rowing", 1, 1)])
    assert_same_rows(skill_counts.rejected.read(), [(7, ",AA"), (7, "2,AA,more")])


def test_batch_metrics_cover_disjoint_arrival_time_ranges(spark, odd_dir):
    metrics = sorted(
        to_sorted_rows(streams.stream_batch_metrics(spark, odd_dir, batch_limit=150))
    )
    messages = to_sorted_rows(
        run_duckdb_query(
            odd_dir, f"WITH {DECODED_CTES} SELECT msg_ts, crt_dttm FROM parsed"
        )
    )
    assert len(metrics) == 4 and sum(batch[3] for batch in metrics) == len(messages)
    assert all(earlier[2] < later[1] for earlier, later in pairwise(metrics))
    for _, first_ts, last_ts, *counts in metrics:
        poll_timestamps = [
            poll_ts
            for arrival_ts, poll_ts in messages
            if first_ts <= arrival_ts <= last_ts
        ]
        assert counts == [
            len(poll_timestamps),
            poll_timestamps.count(None),
            len(set(poll_timestamps) - {None}),
        ]


@pytest.mark.parametrize(
    "seconds, slices", [([], 0), ([5] * 9, 1), ([1] + [5] * 99, 2), ([1] * 99 + [5], 2)]
)
def test_replay_has_two_slices_when_arrival_times_differ(
    spark, workspace, seconds, slices
):
    messages_df = create_df(
        spark, "msg_ts timestamp_ntz", [(timestamp_at(second),) for second in seconds]
    )
    assert Replay(workspace, "log", messages_df).slices_left == slices


def test_message_text_stream_decodes_payloads_without_truncation(spark, tmp_path):
    # Synthetic payloads, some with invalid UTF-8.
    payloads = [
        None,
        b"",
        b" a\r\nb ",
        "한글".encode()[:-1],
        b"\xff\xfe",
        b"\xf0\x9f\x9a!",
        b"long " * 50_000,
    ]
    messages = build_message_log(list(zip(payloads, reversed(payloads), strict=True)))
    expected = [
        (
            partition,
            offset,
            *[
                payload if payload is None else payload.decode(errors="replace")
                for payload in (key, value)
            ],
        )
        for key, value, _, partition, offset, _ in messages
    ]
    assert_same_rows(
        streams.stream_message_text(
            spark, write_tables(tmp_path, person_messages=messages)
        ),
        expected,
    )


def test_subscription_starts_at_earliest_offsets_and_tolerates_data_loss(spark):
    assert Subscription.from_session(spark) is None
    configured_session = spark.newSession()
    configured_session.conf.set(SERVERS_CONFIG_KEY, "broker.example:9092")
    configured_session.conf.set(TOPIC_CONFIG_KEY, "docks")
    assert Subscription.from_session(configured_session).options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "docks",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10000",
    }
    assert (
        "maxOffsetsPerTrigger"
        not in Subscription("broker.example:9092", "docks", batch_limit=None).options()
    )


def test_broker_records_match_archived_log_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    assert (
        as_messages(empty_dataframe(spark, kafka_schema)).dtypes
        == empty_dataframe(spark, schemas.MESSAGES).dtypes
    )
