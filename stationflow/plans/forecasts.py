"""Plans for rider forecast requests and network planning."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.analytics import forecasts, network
from stationflow.analytics.stations import sites
from stationflow.sources.tables import read_table, read_tables

_REQUEST_INPUTS = (
    "forecast_requests",
    "rent_history",
    "prior_hourly_stats",
    "holiday_calendar",
)


def availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast bike availability for each request's station and time."""
    inputs = read_tables(
        spark, data_dir, "forecast_requests", "prior_hourly_stats", "holiday_calendar"
    )
    forecast_df = forecasts.station_forecast(*inputs)
    return forecast_df.select(
        "request_id", "stt_id", "hh", "day_type", "sample_cnt", "expected_prk_cnt"
    )


def weekday_availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast bike availability for each request's station and time, by day of week."""
    forecast_df = forecasts.weekday_forecast(
        *read_tables(spark, data_dir, "forecast_requests", "rent_history")
    )
    return forecast_df.select(
        "request_id", "stt_id", "day_of_week", "hh", "sample_cnt", "expected_prk_cnt"
    )


def area_availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast bike availability within walking distance of each request's location."""
    requests, history, statistics, holidays = read_tables(
        spark, data_dir, *_REQUEST_INPUTS
    )
    return forecasts.area_forecast(requests, sites(history), statistics, holidays)


def nearest_stocked_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, find the three nearest stations expected to have a bike."""
    requests, history, statistics, holidays = read_tables(
        spark, data_dir, *_REQUEST_INPUTS
    )
    return forecasts.nearest_stocked(requests, sites(history), statistics, holidays)


def neighbour_forecast_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute forecasts for new stations and unobserved hours from neighbouring stations."""
    history, statistics = read_tables(
        spark, data_dir, "rent_history", "prior_hourly_stats"
    )
    return forecasts.fill_from_neighbours(sites(history), statistics)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast by predicting each day from the means of earlier days."""
    return forecasts.backtest(
        *read_tables(
            spark, data_dir, "rent_history", "prior_hourly_stats", "holiday_calendar"
        )
    )


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into zones by linking those within walking distance of each other."""
    return network.zones(sites(read_table(spark, data_dir, "rent_history")))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short-distance truck moves that restore stations to their typical morning stock."""
    history, statistics = read_tables(
        spark, data_dir, "rent_history", "prior_hourly_stats"
    )
    return network.rebalancing_plan(history, sites(history), statistics)


def trip_flow_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate origin-destination trip flows from station totals and distances."""
    history = read_table(spark, data_dir, "rent_history")
    return network.trip_flows(history, sites(history))
