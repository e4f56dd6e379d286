"""Sums and counts of parked bikes. Both are additive across days, and their ratio is the forecast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date, try_divide, weekday

from stationflow.functions.calendar import day_type
from stationflow.functions.parsing import parse_ymd

STATS_KEY = ["stt_id", "hh", "day_type"]


def mean_parked() -> Column:
    """Return the mean number of parked bikes for a statistics row, or null if its count is zero."""
    return expr("IF(total_data_cnt > 0, sum_prk_cnt / total_data_cnt, NULL)")


def with_day_type(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a ``day_type`` column derived from ``ymd``."""
    return df.withColumn("day_type", day_type(parse_ymd("ymd"), holidays))


def hourly_sums(history: DataFrame) -> DataFrame:
    """Aggregate non-null stock values into ``daily_sum`` and ``daily_cnt`` per day, station and hour."""
    return history.groupBy("ymd", "stt_id", "hh").agg(
        F.sum("lst_prk_cnt").alias("daily_sum"), count("lst_prk_cnt").alias("daily_cnt")
    )


def daily_increments(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute each day's statistics increments per station and hour, without deduplicating rows."""
    return with_day_type(hourly_sums(history), holidays).select(
        "ymd", *STATS_KEY, "daily_sum", "daily_cnt"
    )


def add_increments(statistics: DataFrame, increments: DataFrame) -> DataFrame:
    """Add ``daily_sum`` and ``daily_cnt`` to the statistics, keeping unmatched keys from both inputs."""
    aligned_increments = increments.selectExpr(
        *STATS_KEY,
        "coalesce(daily_sum, 0) AS sum_prk_cnt",
        "daily_cnt AS total_data_cnt",
    )
    return (
        statistics.unionByName(aligned_increments)
        .groupBy(*STATS_KEY)
        .agg(
            F.sum("sum_prk_cnt").alias("sum_prk_cnt"),
            F.sum("total_data_cnt").alias("total_data_cnt"),
        )
    )


def duplicate_corrections(
    statistics: DataFrame, history: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return the current and deduplicated statistics for keys inflated by duplicate polls in ``history``.

    Only the excess is subtracted, which preserves the contribution of days that have expired from the lake.
    """
    duplicate_polls = (
        history.filter("lst_prk_cnt IS NOT NULL")
        .groupBy("crt_dttm", "stt_id", "hh")
        .agg(
            expr("sum(lst_prk_cnt) - max(lst_prk_cnt) AS excess_sum"),
            expr("count(*) - 1 AS excess_cnt"),
        )
        .filter("excess_cnt > 0")
    )
    excess = (
        duplicate_polls.withColumn("day_type", day_type(to_date("crt_dttm"), holidays))
        .groupBy(*STATS_KEY)
        .agg(
            F.sum("excess_sum").alias("excess_sum"),
            F.sum("excess_cnt").alias("excess_cnt"),
        )
    )
    corrected = statistics.join(excess, STATS_KEY).selectExpr(
        *STATS_KEY,
        "sum_prk_cnt AS old_sum",
        "total_data_cnt AS old_cnt",
        "sum_prk_cnt - excess_sum AS new_sum",
        "total_data_cnt - excess_cnt AS new_cnt",
    )
    return corrected.withColumn("new_mean", try_divide("new_sum", "new_cnt"))


def weekday_means(history: DataFrame) -> DataFrame:
    """Compute mean stock per station, day of week (0 is Monday) and hour, treating holidays as regular days."""
    weekday_totals = (
        hourly_sums(history)
        .groupBy("stt_id", weekday(parse_ymd("ymd")).alias("day_of_week"), "hh")
        .agg(
            expr("coalesce(sum(daily_sum), 0) AS sum_prk_cnt"),
            expr("sum(daily_cnt) AS total_data_cnt"),
            expr("count(daily_sum) AS day_cnt"),
        )
    )
    return weekday_totals.withColumn("mean_prk_cnt", mean_parked())
