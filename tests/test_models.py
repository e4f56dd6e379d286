"""Tests for trained models: holdout accuracy, absence of data leakage, and recovery of known ground truth."""

import math
import random
from pathlib import Path

import numpy as np
import pytest

from stationflow import schemas
from stationflow.analytics.readings import flow_totals, with_calendar
from stationflow.models import clusters, next_hour, rents, true_demand
from stationflow.operators import sizing
from stationflow.plans import models
from stationflow.plans.shared_sql import READINGS_CTE
from stationflow.sources.tables import read_table, read_tables
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    run_duckdb_query,
    create_df,
    build_lake_row,
    timestamp_at,
    to_sorted_rows,
    write_tables,
)

TEST_WEEK_PREDICATE = (
    "crt_dttm::DATE > (SELECT max(crt_dttm)::DATE - 7 FROM rent_history)"
)

HOURLY_RENTS_SQL = f"""
WITH {READINGS_CTE},
hours AS (
    SELECT stt_id, ymd, hh, sum(rent_cnt)::BIGINT AS actual_rents, {TEST_WEEK_PREDICATE} AS test
    FROM readings GROUP BY ALL
)
SELECT stt_id, ymd, hh, actual_rents,
       coalesce(avg(actual_rents) FILTER (NOT test) OVER (PARTITION BY stt_id),
                avg(actual_rents) FILTER (NOT test) OVER (), 0) AS baseline_rents
FROM hours QUALIFY test
"""

HOURLY_STOCK_SQL = f"""
WITH {READINGS_CTE},
training AS (SELECT * FROM counted WHERE NOT {TEST_WEEK_PREDICATE}),
usual AS (SELECT stt_id, hh, day_type, avg(lst_prk_cnt) AS usual FROM training GROUP BY ALL),
hours AS (
    SELECT stt_id, ymd, hh, day_type, date_trunc('hour', crt_dttm) AS hour, {TEST_WEEK_PREDICATE} AS test,
           avg(lst_prk_cnt) AS mean, min(lst_prk_cnt) AS low, arg_max(lst_prk_cnt, crt_dttm) AS final
    FROM counted GROUP BY ALL
)
SELECT now.stt_id, now.ymd, now.hh, now.mean AS actual_mean,
       earlier.final AS prev_prk_cnt, now.low <= 0 AS ran_empty,
       coalesce(usual, (SELECT avg(lst_prk_cnt) FROM training), 0) AS baseline_mean
FROM (FROM hours LEFT JOIN usual USING (stt_id, hh, day_type)) now
JOIN hours earlier ON earlier.stt_id = now.stt_id AND earlier.hour + INTERVAL 1 HOUR = now.hour
WHERE now.test
"""

MODEL_EXPECTATIONS = {
    "hourly_rent_model": ("predicted_rents", HOURLY_RENTS_SQL),
    "next_hour_availability_model": (
        "predicted_mean",
        f"SELECT stt_id, ymd, hh, actual_mean, baseline_mean FROM ({HOURLY_STOCK_SQL})",
    ),
    "stockout_risk_model": (
        "risk",
        f"SELECT stt_id, ymd, hh, prev_prk_cnt, ran_empty FROM ({HOURLY_STOCK_SQL}) WHERE prev_prk_cnt > 0",
    ),
}


def _rmse(result, prediction_col, label_col):
    return math.sqrt(((result[prediction_col] - result[label_col]) ** 2).mean())


def _run_and_validate_model(spark, name, data_dir):
    """Run a model plan, check its non-prediction columns against the reference SQL, and return the result."""
    prediction_col, sql = MODEL_EXPECTATIONS[name]
    result = getattr(models, name)(spark, data_dir).toArrow()
    assert_matches_sql(result.drop(prediction_col), data_dir, sql)
    assert all(
        math.isfinite(value) and value >= 0
        for value in result[prediction_col].to_pylist()
    )
    return result.to_pandas()


def test_rent_model_outperforms_station_mean_baseline(spark, small_dir):
    result = _run_and_validate_model(spark, "hourly_rent_model", small_dir)
    assert _rmse(result, "predicted_rents", "actual_rents") <= 0.92 * _rmse(
        result, "baseline_rents", "actual_rents"
    )


def test_availability_model_outperforms_hourly_mean_baseline(spark, small_dir):
    result = _run_and_validate_model(spark, "next_hour_availability_model", small_dir)
    assert _rmse(result, "predicted_mean", "actual_mean") <= 0.5 * _rmse(
        result, "baseline_mean", "actual_mean"
    )


def test_stockout_model_has_high_auc_and_is_calibrated(spark, small_dir):
    result = _run_and_validate_model(spark, "stockout_risk_model", small_dir)
    pos_scores, neg_scores = (
        result.risk[result.ran_empty == label].to_numpy() for label in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.9
    assert result.risk.max() <= 1 and result.risk.mean() == pytest.approx(
        result.ran_empty.mean(), abs=0.02
    )


@pytest.mark.parametrize("name", MODEL_EXPECTATIONS)
def test_predictions_have_no_leakage_from_target_hour_or_later(
    spark, odd_dir, tmp_path, name
):
    tables = generate_edge_case_tables()
    cutoff = ("20250306", "00")
    tables["rent_history"] = [
        (*row[:2], 5, 0, row[4] and 0, *row[5:]) if row[-2:] >= cutoff else row
        for row in tables["rent_history"]
    ]
    original, perturbed = (
        _run_and_validate_model(spark, name, data_dir)
        for data_dir in (odd_dir, write_tables(tmp_path, **tables))
    )

    def get_predictions_through_cutoff(result):
        rows = result[["stt_id", "ymd", "hh", MODEL_EXPECTATIONS[name][0]]].itertuples(
            index=False
        )
        return [tuple(row) for row in rows if row[1:3] <= cutoff]

    assert any(row[1:3] == cutoff for row in get_predictions_through_cutoff(original))
    assert_same_rows(
        get_predictions_through_cutoff(perturbed),
        get_predictions_through_cutoff(original),
    )


@pytest.mark.parametrize("name", MODEL_EXPECTATIONS)
@pytest.mark.parametrize(
    "days", [[0], [0, 10]], ids=["no training days", "uneventful training"]
)
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, name, days):
    history = [
        build_lake_row("A", day * 86_400 + hour * 3_600, 4)
        for day in days
        for hour in range(3)
    ]
    assert (
        len(
            _run_and_validate_model(
                spark, name, write_tables(tmp_path, rent_history=history)
            )
        )
        >= 2
    )


def test_saved_models_can_be_loaded(spark, workspace, tiny_dir):
    history_df, holidays_df = read_tables(
        spark, tiny_dir, "rent_history", "holiday_calendar"
    )
    hourly_df = with_calendar(flow_totals(history_df, "day", "hour"), holidays_df)
    assert_same_rows(
        rents.RentModel.train(workspace, hourly_df).predict(hourly_df),
        rents.RentModel.load(workspace).predict(hourly_df),
    )

    with pytest.raises(FileNotFoundError):
        next_hour.StockoutRiskModel.load(workspace)
    outlook_df = next_hour.train_outlook(workspace, history_df, holidays_df)
    last_day_sql = f"""
        WITH {READINGS_CTE},
        coming AS (SELECT date_trunc('hour', max(crt_dttm)) + INTERVAL 1 HOUR AS hour, max(ymd) AS today FROM readings)
        SELECT stt_id, strftime(hour, '%Y%m%d') AS ymd, strftime(hour, '%H') AS hh,
               arg_max(lst_prk_cnt, crt_dttm) AS prev_prk_cnt
        FROM readings JOIN coming ON ymd = today GROUP BY ALL"""
    assert_matches_sql(
        outlook_df.drop("predicted_mean", "risk", "stale_hours"), tiny_dir, last_day_sql
    )
    rows_with_count = outlook_df.where("prev_prk_cnt IS NOT NULL").collect()
    assert all(
        row.predicted_mean >= 0 and 0 <= row.risk <= 1 for row in rows_with_count
    )
    assert next_hour.StockoutRiskModel.load(workspace).weights[0] < 0


def test_inference_reads_only_recent_partitions_and_does_not_modify_models(
    spark, workspace, empty_dir
):
    lake = workspace.lake()
    holidays_df = read_table(spark, empty_dir, "holiday_calendar")
    rows = [
        build_lake_row(station, day * 86_400 + offset_s, 5)
        for station in "ABC"
        for day in (0, 7)
        for offset_s in range(0, 14_400, 3_600)
    ]
    latest_readings = [("A", 7_200, 5), ("B", 0, 5), ("C", 0, None)]
    rows += [
        build_lake_row(station, 21 * 86_400 + offset_s, count)
        for station, offset_s, count in latest_readings
    ]
    lake.append(create_df(spark, schemas.RENT_HISTORY, rows), "history")
    trainers = (rents.train_week_ahead, next_hour.train_outlook)
    training_results = [
        to_sorted_rows(train(workspace, lake.read(), holidays_df)) for train in trainers
    ]
    stock_forecasts = [(row[0], row[3], row[4], row[6]) for row in training_results[1]]
    assert stock_forecasts == [("A", 5, 5, 0), ("B", 5, 5, 2), ("C", None, 5, None)]

    # Add a deliberately corrupt Parquet file so that any read of the first day's partition fails.
    Path(
        lake.folder.path.removeprefix("file:"), "ymd=20250310/hh=08/part-junk.parquet"
    ).write_text("not Parquet")
    files = list_data_files(workspace.root)
    for predict, expected in zip(
        (rents.week_ahead, next_hour.outlook), training_results, strict=True
    ):
        assert_same_rows(predict(workspace, lake.read(), holidays_df), expected)
    assert list_data_files(workspace.root) == files


def test_outlook_predicts_recurring_morning_stockout(spark, tmp_path):
    stock_at_nine = {"drains": 0, "steady": 10, "fills": 16}
    history = [
        build_lake_row("uncounted", 0, None),
        build_lake_row("closed", -7 * 86_400, 5),
    ]
    for week_offset_s in range(0, -40 * 7 * 86_400, -7 * 86_400):
        for station, stock in stock_at_nine.items():
            history += [
                build_lake_row(station, week_offset_s, count)
                for count in (10, 10, None)
            ]
            history += (
                [build_lake_row(station, week_offset_s + 3_600, stock)]
                if week_offset_s
                else []
            )

    result = models.next_hour_outlook(
        spark, write_tables(tmp_path, rent_history=history)
    ).collect()
    assert {(row.ymd, row.hh) for row in result} == {("20250310", "09")}
    result.remove(("uncounted", "20250310", "09", None, None, None, None))
    assert {row.stt_id: row.predicted_mean for row in result} == pytest.approx(
        stock_at_nine, abs=0.1
    )
    risks = {row.stt_id: row.risk for row in result}
    assert risks == pytest.approx({"drains": 1, "steady": 0, "fills": 0}, abs=0.02)


def test_week_ahead_forecast_reproduces_weekly_pattern_for_active_stations(
    spark, tmp_path
):
    def get_expected_rents(ts):
        return 6 if ts.hour == 8 and ts.weekday() < 5 else 1

    history_times, forecast_times = (
        [timestamp_at(hour * 3_600) for hour in hours]
        for hours in (range(14 * 24), range(14 * 24, 21 * 24))
    )
    history = [
        build_lake_row("open", ts, None, get_expected_rents(ts)) for ts in history_times
    ]
    history += history[:30] + [
        build_lake_row("closed", ts, 0, get_expected_rents(ts))
        for ts in history_times[: 7 * 24]
    ]
    result = to_sorted_rows(
        models.week_ahead_rents(spark, write_tables(tmp_path, rent_history=history))
    )
    assert [row[:3] for row in result] == [
        ("open", f"{ts:%Y%m%d}", f"{ts:%H}") for ts in forecast_times
    ]
    assert [row[-1] for row in result] == pytest.approx(
        [get_expected_rents(ts) for ts in forecast_times]
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_clusters_have_low_inertia_and_correct_centroid_distances(
    spark, workspace, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result = to_sorted_rows(
        clusters.cluster_stations(
            workspace, read_table(spark, data_dir, "rent_history")
        )
    )
    hourly_flows = {}
    sql = f"WITH {READINGS_CTE} SELECT stt_id, hh::INT, sum(rent_cnt), sum(return_cnt) FROM readings GROUP BY ALL"
    for station, hour, *totals in to_sorted_rows(run_duckdb_query(data_dir, sql)):
        hourly_flows.setdefault(station, np.zeros(48))[[hour, 24 + hour]] = totals
    assert {row[0]: row[1] for row in result} == {
        station: totals.sum()
        for station, totals in hourly_flows.items()
        if totals.any()
    }

    profiles = np.array([hourly_flows[row[0]] / row[1] for row in result])
    labels = np.array([row[2] for row in result])
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).all()
    assert [row[3] for row in result] == pytest.approx(sq_distances.min(axis=1))
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    saved_clusters = (
        workspace.entry(clusters.CLUSTER_TABLE).read().orderBy("cluster_id").collect()
    )
    assert np.allclose([row.mean_profile for row in saved_clusters], centroids)


@pytest.mark.parametrize("profiles", [1, 2, 4])
def test_creates_one_cluster_per_distinct_profile(spark, tmp_path, profiles):
    history = [
        build_lake_row(f"S{i}", 3_600 * min(i, profiles - 1), 1, rents=i + 1)
        for i in range(30)
    ]
    result = models.station_usage_clusters(
        spark, write_tables(tmp_path, rent_history=history)
    ).collect()
    assert len({row.cluster_id for row in result}) == profiles
    assert [row.sq_distance for row in result] == [0] * 30


def _simulate_mornings(days, walk_share):
    """Simulate a demand of 6 riders per hour per station. "flaky" is near "steady" and is empty every other day."""
    rng, rows = np.random.default_rng(9), []
    locations = {
        "flaky": ("41.2", "161.3"),
        "steady": ("41.201", "161.3"),
        "alone": ("42.2", "161.3"),
    }
    for day in range(days):
        for station, location in locations.items():
            is_empty = station == "flaky" and day % 2
            rate = 6 + (6 * walk_share if station == "steady" and day % 2 else 0)
            stock = 0 if is_empty else 100
            for poll in range(7):
                rows.append(
                    build_lake_row(
                        station, day * 7 * 86_400 + poll * 600, stock, place=location
                    )
                )
                stock += (
                    0 if is_empty else int(rng.poisson(1)) - int(rng.poisson(rate / 6))
                )
    random.Random(9).shuffle(rows)
    return (
        rows
        + rows[:50]
        + [
            build_lake_row("never stocked", offset_s, 0, place=("", ""))
            for offset_s in (0, 600)
        ]
    )


def test_true_demand_recovers_unobserved_rents_and_walk_share(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, rent_history=_simulate_mornings(days=1_500, walk_share=0.5)
    )
    estimates = {
        row.stt_id: row for row in models.true_demand_model(spark, data_dir).collect()
    }
    assert [station for station, row in estimates.items() if row.is_pooled] == [
        "never stocked"
    ]
    assert (
        estimates["never stocked"].lost_riders
        == estimates.pop("never stocked").true_demand
        == pytest.approx(6, rel=0.2)
    )
    for estimate in estimates.values():
        assert estimate.true_demand == pytest.approx(6, rel=0.08)
        component_sum = (
            estimate.seen_rents
            + estimate.hidden_rents
            - estimate.walked_in
            + estimate.walked_out
            + estimate.lost_riders
        )
        assert component_sum == pytest.approx(estimate.true_demand)
    assert estimates["alone"].seen_rents < 3.5 and estimates["alone"].walk_share == 0
    assert estimates["flaky"].walk_share == pytest.approx(0.5, abs=0.1)
    assert estimates["flaky"].walked_out == pytest.approx(
        estimates["steady"].walked_in, rel=0.02
    )


def test_true_demand_is_recovered_across_rates_with_and_without_rebalancing(
    spark, tmp_path
):
    rng, history = np.random.default_rng(11), []
    stations = {
        f"{rate} {truck_prob}": (rate, truck_prob)
        for rate in (6, 30, 60, 120)
        for truck_prob in (0, 0.04)
    }
    for station, (rate, truck_prob) in stations.items():
        for week in range(800):
            stock_deltas = rng.poisson(rate / 6, 7) - rng.poisson(rate / 6, 7)
            stock_deltas += (
                (rng.random(7) < truck_prob)
                * rng.integers(10, 41, 7)
                * rng.choice([-1, 1], 7)
            )
            polls = enumerate((1_000 + stock_deltas.cumsum()).tolist())
            history += [
                build_lake_row(
                    station, week * 604_800 + poll * 600, stock, place=("", "")
                )
                for poll, stock in polls
            ]
    history += [
        build_lake_row("refilled", offset_s, stock, place=("", ""))
        for offset_s, stock in [(0, 0), (600, 30), (900, 29)]
    ]

    result = models.true_demand_model(
        spark, write_tables(tmp_path, rent_history=history)
    ).collect()
    estimates = {row.stt_id: row for row in result}
    assert estimates.pop("refilled").empty_share == pytest.approx(2 / 3)
    expected_rates = {station: rate for station, (rate, _) in stations.items()}
    assert {
        station: row.true_demand for station, row in estimates.items()
    } == pytest.approx(expected_rates, rel=0.1)


def test_true_demand_scales_partitions_with_row_count_without_changing_results(
    spark, tmp_path, monkeypatch
):
    history = _simulate_mornings(days=60, walk_share=0.5)
    data_dir = write_tables(tmp_path, rent_history=history)
    expected_df = models.true_demand_model(spark, data_dir)
    materialize = true_demand.materialize
    materialized_dfs = []
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        true_demand,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", len(history) // 12)

    assert_same_rows(models.true_demand_model(spark, data_dir), expected_df)
    _pairs_df, steps_df, hourly_df, *_ = materialized_dfs
    assert len(steps_df.inputFiles()) >= 12 and len(hourly_df.inputFiles()) >= 12
    assert spark.conf.getAll == original_conf
