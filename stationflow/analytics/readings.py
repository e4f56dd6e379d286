"""Readings: lake rows deduplicated to one per station and poll time.

Retries and re-sent snapshots leave duplicates in the lake, some with conflicting values. Deduplication takes a
single shuffle by station and day, so later operations within a station-day need no further shuffle. It also
bounds downstream work: a station has at most one reading per second.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stationflow.feed.clock import MAX_GAP_S
from stationflow.functions.calendar import day_type, days_before
from stationflow.functions.times import (
    DAY_S,
    HOUR_S,
    hh_text,
    period_number,
    to_seconds,
    ymd_text,
)
from stationflow.operators.copies import (
    greatest_per_key_by_range,
    greatest_per_position,
)
from stationflow.operators.sequences import with_next

# The timestamp comes first because it resolves comparisons sooner when Spark sorts rows for partial aggregation.
POLL_KEY = ["crt_dttm", "stt_id"]
# When duplicates conflict, keep the row that ranks highest by these columns.
COUNT_RANK = ["lst_prk_cnt", "rent_cnt", "return_cnt"]
ROW_RANK = [*COUNT_RANK, "stt_nm", "stt_lttd", "stt_lgtd"]


def distinct_rows(history: DataFrame) -> DataFrame:
    """Deduplicate the lake, keeping one unmodified row per key with its occurrence count as ``copy_cnt``.

    The result is range-partitioned by time, so it can be written by hour into few files without repartitioning.
    """
    deduped = greatest_per_key_by_range(history, POLL_KEY, ROW_RANK, "copy_cnt")
    partition_cols = {"ymd": ymd_text("crt_dttm"), "hh": hh_text("hour(crt_dttm)")}
    return deduped.withColumns(partition_cols).select(*history.columns, "copy_cnt")


def with_epoch_seconds(history: DataFrame) -> DataFrame:
    """Add ``at``, the poll time in epoch seconds, which `operators.sequences` uses to order rows."""
    return history.withColumn("at", to_seconds("crt_dttm"))


def rows_with_known_stock(history: DataFrame) -> DataFrame:
    """Filter to rows with non-null stock and apply `with_epoch_seconds`. Duplicates are kept."""
    return with_epoch_seconds(history.filter("lst_prk_cnt IS NOT NULL"))


def readings(history: DataFrame, rank_cols: list[str]) -> DataFrame:
    """Return the highest-ranking ``rank_cols`` per station and epoch second ``at``, with ``day`` and ``hour``."""
    with_day = with_epoch_seconds(history).withColumn("day", period_number("at", DAY_S))
    deduped = greatest_per_position(with_day, ["stt_id", "day"], rank_cols)
    return deduped.withColumn("hour", period_number("at", HOUR_S))


def flow_readings(history: DataFrame) -> DataFrame:
    """Return `readings` with the nullable stock and the rental and return counts."""
    return readings(history, COUNT_RANK)


def stock_readings(history: DataFrame) -> DataFrame:
    """Return `readings` with only the stock, ``lst_prk_cnt``, excluding nulls."""
    return readings(history.filter("lst_prk_cnt IS NOT NULL"), ["lst_prk_cnt"])


def flow_totals(history: DataFrame, *period_cols: str) -> DataFrame:
    """Aggregate readings into ``rent_total`` and ``return_total`` by station and ``period_cols``."""
    return (
        flow_readings(history)
        .groupBy("stt_id", *period_cols)
        .agg(
            F.sum("rent_cnt").alias("rent_total"),
            F.sum("return_cnt").alias("return_total"),
        )
    )


def intervals(history: DataFrame) -> DataFrame:
    """Return the intervals between each station's consecutive readings with known stock, excluding outages.

    Each row has the first reading's columns, the duration in ``seconds``, and the next reading's counts
    prefixed with ``next_``.
    """
    count_cols = ["lst_prk_cnt", "rent_cnt"]
    paired = with_next(
        rows_with_known_stock(history),
        ["stt_id"],
        count_cols,
        within=MAX_GAP_S,
        has_copies=True,
    )
    return paired.filter("next_at IS NOT NULL").withColumns(
        {"hour": period_number("at", HOUR_S), "seconds": expr("next_at - at")}
    )


def with_calendar(df: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Derive ``ymd`` from ``day`` or ``hour``, ``hh`` if ``hour`` exists, and ``day_type`` if given ``holidays``."""
    day = "day" if "day" in df.columns else "floor(hour / 24)"
    date = f"date_from_unix_date(int({day}))"
    columns = {"ymd": ymd_text(date)}
    if "hour" in df.columns:
        columns["hh"] = hh_text("hour")
    if holidays is not None:
        columns["day_type"] = day_type(expr(date), holidays)
    return df.withColumns(columns)


def latest_ymd(history: DataFrame) -> str | None:
    """Return the lake's latest ``ymd`` as a literal that filters can use for partition and row group pruning.

    For a partitioned lake, only the latest day in the file listing is read, unless it has no rows.
    """
    if partition_match := re.search(
        r"/ymd=(\d{8})/", max(history.inputFiles(), default="")
    ):
        if (
            latest := history.filter(col("ymd") >= partition_match[1])
            .agg(F.max("ymd"))
            .first()[0]
        ):
            return latest
    return history.agg(F.max("ymd")).first()[0]


def last_days(history: DataFrame, days: int = 1) -> DataFrame:
    """Filter to the most recent ``days`` calendar days in the lake."""
    latest = latest_ymd(history)
    return history.filter(
        col("ymd")
        >= lit(days_before(latest, days - 1) if latest and days > 1 else latest)
    )


def distinct_days(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``ymd`` values. Safe to collect: there are 365 a year, regardless of row count."""
    return sorted(row.ymd for row in df.select("ymd").distinct().collect())
