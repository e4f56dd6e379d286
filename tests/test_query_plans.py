"""Tests for the physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql.functions import col

from stationflow import schemas
from stationflow.analytics.forecasts import station_forecast
from stationflow.analytics.readings import rows_with_known_stock
from stationflow.plans.registry import all_plans
from stationflow.sources.tables import read_table, read_tables
from stationflow.streaming.outcomes import match_outcomes
from tests.support import (
    assert_matches_sql,
    create_df,
    build_lake_row,
    get_reference_sql,
)

PLANS = all_plans()


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield get_physical_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_each_payload_is_parsed_once_and_only_if_needed(spark, tiny_dir, explain):
    assert explain(PLANS["decode_snapshots"](spark, tiny_dir)).count("from_json") == 2
    assert "msg_value" not in explain(PLANS["tick_sessions"](spark, tiny_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, explain):
    plan = explain(PLANS["latest_day_board"](spark, tiny_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(ymd,\d{8}\)", plan)
    assert "stt_nm" not in plan


def test_lake_day_filter_uses_partition_pruning(spark, workspace, explain):
    workspace.lake().append(
        create_df(spark, schemas.RENT_HISTORY, [build_lake_row("A", 0, 1)]), "rows"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*20250310",
        explain(workspace.lake().read().where(col("ymd").isin(["20250310"]))),
    )


ORDERED_REPORTS = [
    "availability_resample",
    "flow_consistency_audit",
    "lost_demand_estimate",
    "required_opening_stock",
    "stockout_episodes",
    "stuck_counters",
    "time_weighted_availability",
]


@pytest.mark.parametrize("name", ORDERED_REPORTS)
def test_windows_are_partitioned_by_station_and_block_or_day(
    spark, tiny_dir, explain, name
):
    windows = re.findall(
        r"windowspecdefinition\(([^(]*)", explain(PLANS[name](spark, tiny_dir))
    )
    assert windows and all(
        re.match(r"stt_id#\d+, (_block|day)#", window) for window in windows
    )


@pytest.mark.parametrize(
    "name", [*ORDERED_REPORTS, "demand_heatmap", "network_demand_rollup"]
)
def test_heavily_duplicated_rows_are_pre_aggregated_before_first_shuffle(
    spark, crowded_dir, explain, name
):
    result_df = PLANS[name](spark, crowded_dir)
    assert "partial_max" in explain(result_df).rpartition("Exchange")[2]
    assert_matches_sql(result_df, crowded_dir, get_reference_sql(PLANS[name]))


@pytest.mark.parametrize(
    "name",
    [
        "availability_resample",
        "bulk_move_split",
        "flow_consistency_audit",
        "required_opening_stock",
    ],
)
def test_per_station_day_plans_use_one_shuffle(spark, tiny_dir, explain, name):
    assert explain(PLANS[name](spark, tiny_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "area_availability_forecast",
        "nearest_stocked_stations",
        "demand_anomalies",
        "top_stations_daily",
        "skill_pairs",
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, tiny_dir, explain, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", explain(PLANS[name](spark, tiny_dir))
    )


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, explain):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        explain(PLANS["top_stations_daily"](spark, tiny_dir)),
    )


def test_outcome_joins_do_not_broadcast_statistics_or_readings_even_when_small(
    spark, odd_dir, explain
):
    input_dfs = read_tables(
        spark, odd_dir, "forecast_requests", "prior_hourly_stats", "holiday_calendar"
    )
    plan = explain(
        match_outcomes(
            station_forecast(*input_dfs),
            rows_with_known_stock(read_table(spark, odd_dir, "rent_history")),
        )
    )
    assert re.findall(r"(\w+Join) \[stt_id", plan) == ["SortMergeJoin"] * 2
