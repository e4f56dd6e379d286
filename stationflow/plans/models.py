"""Plans that train a model, save it, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.analytics.stations import sites
from stationflow.models import clusters, next_hour, rents, true_demand
from stationflow.sources.tables import read_table, read_tables
from stationflow.storage.workspace import Workspace

_INPUTS = ("rent_history", "holiday_calendar")


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their hourly rental and return patterns."""
    return clusters.cluster_stations(
        Workspace.scratch(spark), read_table(spark, data_dir, "rent_history")
    )


def hourly_rent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly rentals for the final week with a model trained on the preceding weeks."""
    return rents.evaluate_rent_model(
        Workspace.scratch(spark), *read_tables(spark, data_dir, *_INPUTS)
    )


def week_ahead_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the rental model and forecast next week's hourly rentals for each active station."""
    return rents.train_week_ahead(
        Workspace.scratch(spark), *read_tables(spark, data_dir, *_INPUTS)
    )


def next_hour_availability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bike availability one hour ahead over the final week."""
    return next_hour.evaluate_stock_model(
        Workspace.scratch(spark), *read_tables(spark, data_dir, *_INPUTS)
    )


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-hour stockout risk for non-empty stations over the final week."""
    return next_hour.evaluate_risk_model(
        Workspace.scratch(spark), *read_tables(spark, data_dir, *_INPUTS)
    )


def next_hour_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both next-hour models and predict each station's availability and stockout risk."""
    return next_hour.train_outlook(
        Workspace.scratch(spark), *read_tables(spark, data_dir, *_INPUTS)
    )


def true_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly demand per station, including unobserved rentals and demand lost to stockouts."""
    history, holidays = read_tables(spark, data_dir, *_INPUTS)
    return true_demand.estimate_true_demand(
        Workspace.scratch(spark), history, sites(history), holidays
    )
