"""Plans for stations and their bike availability over time."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.analytics import availability, stations
from stationflow.sources.tables import read_table, read_tables


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every station with its current name and location."""
    return stations.directory(read_table(spark, data_dir, "rent_history"))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which a station had no bikes."""
    return availability.stockout_episodes(read_table(spark, data_dir, "rent_history"))


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bike counts that stayed unchanged for an abnormally long time."""
    return availability.stuck_counters(read_table(spark, data_dir, "rent_history"))


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mean stock and the stockout duration per station and hour."""
    return availability.time_weighted(read_table(spark, data_dir, "rent_history"))


def availability_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's stock to five-minute intervals."""
    return availability.resample(read_table(spark, data_dir, "rent_history"))


def approx_availability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate stock quantiles per station, hour and day type."""
    return availability.quantiles(
        *read_tables(spark, data_dir, "rent_history", "holiday_calendar")
    )


def station_stock_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each station's daily mean stock."""
    return availability.stock_trend(read_table(spark, data_dir, "rent_history"))
