"""Classifies dates as working days or days off. Holidays are supplied as a table with a ``ymd`` column."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import weekday, when

from stationflow.functions.parsing import parse_ymd

# The two day types that statistics and forecasts are keyed by.
WEEKDAY = "WEEKDAY"
DAY_OFF = "HOLIDAY_OR_WEEKEND"

_SATURDAY = 5


def days_before(ymd: str, days: int) -> str:
    """Subtract ``days`` calendar days from ``ymd``. Input and output are formatted as ``yyyyMMdd``."""
    return (datetime.strptime(ymd, "%Y%m%d") - timedelta(days=days)).strftime("%Y%m%d")


def day_type(date: Column, holidays: DataFrame) -> Column:
    """Return `DAY_OFF` for Saturdays, Sundays and holidays, and `WEEKDAY` otherwise, including for null dates.

    Holidays are matched with an ``IN`` subquery, so duplicate calendar entries cannot duplicate rows.
    """
    is_holiday = date.isin(holidays.select(parse_ymd("ymd")))
    return when((weekday(date) >= _SATURDAY) | is_holiday, DAY_OFF).otherwise(WEEKDAY)
