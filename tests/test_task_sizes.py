"""Tests that task count scales with input size while task size stays bounded and results stay correct."""

import pytest
from pyspark.sql.functions import spark_partition_id

from stationflow.analytics.readings import distinct_rows, stock_readings
from stationflow.operators import sizing
from stationflow.plans import forecasts, forecasts_sql, lake, lake_sql
from stationflow.sources.tables import read_table
from tests.support import assert_matches_sql, build_lake_row, write_tables


@pytest.mark.parametrize("stations", [200, 600])
def test_backtest_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, capsys, stations
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    history = [
        build_lake_row(f"S{n}", poll * 30_000, (n + poll) % 7)
        for n in range(stations)
        for poll in range(6)
    ]
    prior_stats = [("S0", f"{hour:02d}", "WEEKDAY", 30, 4) for hour in range(24)]
    data_dir = write_tables(
        tmp_path, rent_history=history, prior_hourly_stats=prior_stats
    )

    readings_df = stock_readings(read_table(spark, data_dir, "rent_history"))
    assert (
        max(
            size
            for _, size in readings_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 200
    )

    errors_df = forecasts.forecast_backtest(spark, data_dir)
    errors_df.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning(stt_id" in line
    ]
    assert len(shuffles) == 3 and all(
        f", {len(history) // 100})" in line for line in shuffles
    )
    assert_matches_sql(errors_df, data_dir, forecasts_sql.FORECAST_BACKTEST)


@pytest.mark.parametrize("stations", [200, 600])
def test_deduplication_sorts_bounded_partitions_even_within_one_hour(
    spark, tmp_path, monkeypatch, capsys, stations
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    history = [
        build_lake_row(f"S{n}", poll // 2, (n + poll) % 7)
        for n in range(stations)
        for poll in range(6)
    ]
    data_dir = write_tables(tmp_path, rent_history=history)

    deduplicated_df = distinct_rows(read_table(spark, data_dir, "rent_history"))
    deduplicated_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in pre_shuffle_plan
    assert (
        max(
            size
            for _, size in deduplicated_df.groupBy(spark_partition_id())
            .sum("copy_cnt")
            .collect()
        )
        <= 200
    )
    assert_matches_sql(
        lake.dedup_rent_history(spark, data_dir), data_dir, lake_sql.DEDUP_RENT_HISTORY
    )


def test_deduplication_pre_aggregates_hot_keys_and_counts_all_duplicates(
    spark, crowded_dir, capsys
):
    deduplicated_df = distinct_rows(read_table(spark, crowded_dir, "rent_history"))
    deduplicated_df.explain()
    assert "partial_max" in capsys.readouterr().out.rpartition("Exchange")[2]
    assert_matches_sql(deduplicated_df, crowded_dir, lake_sql.DEDUP_RENT_HISTORY)
