"""Plans that maintain the parked-bike statistics used for forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationflow import schemas
from stationflow.analytics.readings import distinct_days, last_days
from stationflow.analytics.statistics import daily_increments, weekday_means
from stationflow.jobs import statistics as daily
from stationflow.sources.replay import replay_table
from stationflow.sources.tables import (
    empty_dataframe,
    read_table,
    read_tables,
    table_path,
)
from stationflow.storage.workspace import Workspace
from stationflow.streaming.rent_return import lake_stream
from stationflow.streaming.runner import run_replay

# Commit a large backlog in batches to limit the work lost if the job is interrupted.
CATCH_UP_DAYS_PER_RUN = 14

_INPUTS = ("rent_history", "prior_hourly_stats", "holiday_calendar")


def daily_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incremental statistics for each day in the lake."""
    return daily_increments(
        *read_tables(spark, data_dir, "rent_history", "holiday_calendar")
    )


def _workspace_with_last_day(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace whose lake contains the latest day of history.

    History that is partitioned by day is read in place. Otherwise, only the latest day is copied.
    """
    in_place_workspace = Workspace.scratch(
        spark, lake_path=table_path(data_dir, "rent_history")
    )
    if in_place_workspace.lake().days():
        return in_place_workspace
    staging_workspace = Workspace.scratch(spark)
    staging_workspace.lake().append(
        last_days(read_table(spark, data_dir, "rent_history")), "last-day"
    )
    return staging_workspace


def daily_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job that merges the lake's latest day into the statistics."""
    workspace = _workspace_with_last_day(spark, data_dir)
    daily.merge_latest_day(
        workspace,
        *read_tables(spark, data_dir, "holiday_calendar", "prior_hourly_stats")
    )
    return workspace.statistics().read()


def stats_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each completed day into the statistics exactly once, processing the backlog in batches."""
    history, prior_stats, holidays = read_tables(spark, data_dir, *_INPUTS)
    stats_table = Workspace.scratch(spark).statistics()
    stats_table.create(prior_stats)
    completed_days = distinct_days(history)[:-1]
    while daily.applied_days(stats_table) != completed_days:
        daily.apply_days(
            stats_table, history, completed_days, holidays, CATCH_UP_DAYS_PER_RUN
        )
    last_applied_day = max(daily.applied_days(stats_table), default=None)
    return stats_table.read().withColumn(
        "applied_ymd", lit(last_applied_day).cast("string")
    )


def stats_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statistics for all days, restate them without duplicate lake rows, and return the changes."""
    history, prior_stats, holidays = read_tables(spark, data_dir, *_INPUTS)
    stats_table = Workspace.scratch(spark).statistics()
    stats_table.create(prior_stats)
    daily.apply_days(stats_table, history, distinct_days(history), holidays)
    return daily.restate(stats_table, history, holidays)


def holiday_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statistics with an empty holiday calendar, reclassify the holidays, and return the changes."""
    history, prior_stats, holidays = read_tables(spark, data_dir, *_INPUTS)
    stats_table = Workspace.scratch(spark).statistics()
    stats_table.create(prior_stats)
    daily.apply_days(
        stats_table,
        history,
        distinct_days(history),
        empty_dataframe(spark, schemas.HOLIDAY_CALENDAR),
    )
    return daily.reclassify(stats_table, history, holidays)


def weekday_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each station's mean parked-bike count by day of week and hour."""
    return Workspace.scratch(spark).save(
        "weekday_hour_means", weekday_means(read_table(spark, data_dir, "rent_history"))
    )


def feed_to_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: stream into the existing lake, merge completed days, publish the means."""
    history, prior_stats, holidays = read_tables(spark, data_dir, *_INPUTS)
    workspace = Workspace.scratch(spark)
    workspace.lake().append(history, "history")
    run_replay(lake_stream(workspace).writer, replay_table(workspace, data_dir))
    daily.merge_closed_days(workspace, holidays, prior_stats)
    return daily.publish_forecast(workspace)
