"""Tests that approximate plans stay within their error bounds of the exact results."""

from collections import Counter
from datetime import timedelta

import pytest

from stationflow.analytics.activity import active_station_sketches, active_stations
from stationflow.feed.audits import heavy_senders
from stationflow.plans import availability, demand, feed
from stationflow.plans.shared_sql import DECODED_CTES, day_type
from tests.support import run_duckdb_query, group_by_key, to_sorted_rows


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_quantiles(values, estimates, probabilities, relative_error):
    sorted_values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in {
            value
            for rank, value in enumerate(sorted_values, 1)
            if abs(rank - probability * count) <= relative_error * count + 1
        }


def test_stock_quantiles(spark, data_dir):
    sql = f"SELECT stt_id, hh, {day_type('crt_dttm')}, lst_prk_cnt FROM rent_history"
    groups = group_by_key(
        (row[:3], row[3])
        for row in to_sorted_rows(run_duckdb_query(data_dir, sql))
        if row[3] is not None
    )
    result = to_sorted_rows(availability.approx_availability_quantiles(spark, data_dir))
    assert {row[:3]: row[3] for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for row in result:
        _assert_quantiles(groups[row[:3]], row[4:], (0.1, 0.5, 0.9), 0.01)


def test_ingest_lag(spark, data_dir):
    timestamps = to_sorted_rows(
        run_duckdb_query(
            data_dir, f"WITH {DECODED_CTES} SELECT msg_ts, crt_dttm FROM decoded"
        )
    )
    lags_by_hour = group_by_key(
        (
            arrival_ts.replace(minute=0, second=0, microsecond=0),
            (arrival_ts - poll_ts) // timedelta(milliseconds=1),
        )
        for arrival_ts, poll_ts in timestamps
    )
    result = to_sorted_rows(feed.approx_ingest_lag(spark, data_dir))
    assert {row[0]: row[1:3] for row in result} == {
        hour: (len(lags), max(lags)) for hour, lags in lags_by_hour.items()
    }
    for row in result:
        _assert_quantiles(lags_by_hour[row[0]], row[3:], (0.5, 0.95, 0.99), 0.002)


def test_active_stations(spark, data_dir):
    sql = """
        SELECT ymd, hh, count(*), count(DISTINCT stt_id) FROM rent_history
        WHERE rent_cnt > 0 GROUP BY ROLLUP (ymd, hh)"""
    exact_counts = {
        row[:2]: row[2:] for row in to_sorted_rows(run_duckdb_query(data_dir, sql))
    }
    result = to_sorted_rows(demand.approx_active_stations(spark, data_dir))
    assert len(result) == len(exact_counts)
    for grain, ymd, hh, row_cnt, estimate in result:
        assert grain == ("hour" if hh else "day" if ymd else "all")
        assert row_cnt == exact_counts[ymd, hh][0]
        assert estimate == pytest.approx(exact_counts[ymd, hh][1], rel=0.05, abs=2)


def test_heavy_senders(spark, data_dir):
    sql = f"WITH {DECODED_CTES} SELECT strftime(msg_ts, '%Y%m%d'), stt_id FROM decoded WHERE stt_id IS NOT NULL"
    messages = to_sorted_rows(run_duckdb_query(data_dir, sql))
    sender_counts = Counter(messages)
    daily_counts = Counter(ymd for ymd, _ in messages)
    reported_senders = {
        row[:2]: row[2:]
        for row in to_sorted_rows(feed.approx_heavy_senders(spark, data_dir))
    }
    assert {
        key
        for key, count in sender_counts.items()
        if count >= 0.05 * daily_counts[key[0]]
    } <= set(reported_senders)
    for key, (day_cnt, estimate) in reported_senders.items():
        assert day_cnt == daily_counts[key[0]] and sender_counts[key] >= 0.04 * day_cnt
        assert abs(estimate - sender_counts[key]) <= 0.01 * day_cnt


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    station_id_expr = (
        "IF(id % 20 = 0, 'five percent', IF(id % 26 = 1, 'under four', string(id)))"
    )
    df = spark.range(200_000).selectExpr(
        f"{station_id_expr} AS stt_id",
        "binary(to_json(struct(stt_id AS STT_ID, '2025-03-10 08:00:00' AS CRT_DTTM))) AS msg_key",
        "TIMESTAMP_NTZ '2025-03-10 08:00:01' AS msg_ts",
        "1 AS rent_cnt",
        "'20250310' AS ymd",
        "string(10 + id % 7) AS hh",
    )
    [(_, sender, _, estimate)] = heavy_senders(df).collect()
    assert (sender, estimate) == ("five percent", pytest.approx(10_000, abs=2_000))
    grand_total = (
        active_stations(active_station_sketches(df)).filter("grain = 'all'").first()
    )
    assert grand_total.station_estimate == pytest.approx(
        df.select("stt_id").distinct().count(), rel=0.05
    )
