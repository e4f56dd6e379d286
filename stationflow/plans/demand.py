"""Plans for the rental and return dashboards."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.analytics import activity, demand
from stationflow.sources.tables import read_table, read_tables
from stationflow.storage.workspace import Workspace


def latest_day_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's rentals, returns and current stock for the latest day."""
    return demand.latest_day_board(read_table(spark, data_dir, "rent_history"))


def network_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up network-wide rentals and returns per hour, per day and overall."""
    return demand.network_rollup(read_table(spark, data_dir, "rent_history"))


def top_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by rentals for each day."""
    return demand.top_stations(read_table(spark, data_dir, "rent_history"))


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's peak hours on working and non-working days."""
    return demand.peak_hours(
        *read_tables(spark, data_dir, "rent_history", "holiday_calendar")
    )


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rentals and returns by grid cell and hour of day."""
    return demand.heatmap(read_table(spark, data_dir, "rent_history"))


def week_over_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily rentals with the previous week."""
    return demand.week_over_week(read_table(spark, data_dir, "rent_history"))


def required_opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free racks that each station needed at the start of each day."""
    return demand.opening_stock(read_table(spark, data_dir, "rent_history"))


def bulk_move_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each station's daily flow into rider activity and bulk truck moves."""
    return demand.bulk_moves(read_table(spark, data_dir, "rent_history"))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each station's hourly rentals, using comparable earlier days as the baseline."""
    return demand.anomalies(
        *read_tables(spark, data_dir, "rent_history", "holiday_calendar")
    )


def lost_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals lost during stockouts."""
    return demand.lost_demand(read_table(spark, data_dir, "rent_history"))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save hourly sketches of stations with rentals and estimate distinct counts per hour, day and overall."""
    sketches = activity.active_station_sketches(
        read_table(spark, data_dir, "rent_history")
    )
    return activity.active_stations(
        Workspace.scratch(spark).save("active_station_sketches", sketches)
    )
