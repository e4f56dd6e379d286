"""Time-based train/test split for forecast evaluation, holding out the most recent days."""

from pyspark.sql import DataFrame

from stationflow.analytics.readings import latest_ymd
from stationflow.functions.calendar import days_before

TEST_DAYS = 7


def first_test_ymd(history: DataFrame, test_days: int = TEST_DAYS) -> str:
    """Return the first of the last ``test_days`` calendar days in the lake, or an empty string if it has no data."""
    last_ymd = latest_ymd(history)
    return "" if last_ymd is None else days_before(last_ymd, test_days - 1)
