"""Incrementally merges lake data into the cumulative statistics, applying each day exactly once.

The following metadata (``notes``) is published together with the rows, so the two are always consistent:

* ``day_types``: maps each applied day to the day type it was counted under.
* ``open_days``: maps each partially applied day to the folder that stores its increments.
* ``restated_days``: the days whose duplicate rows have been subtracted.
"""

import logging
from collections.abc import Collection, Sequence, Set
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from stationflow.analytics.readings import distinct_days, distinct_rows
from stationflow.analytics.statistics import (
    STATS_KEY,
    add_increments,
    hourly_sums,
    mean_parked,
    with_day_type,
    duplicate_corrections,
)
from stationflow.functions.calendar import DAY_OFF, WEEKDAY
from stationflow.sources.tables import empty_dataframe
from stationflow.storage.scratch import materialize
from stationflow.storage.versioned import Snapshot, VersionedTable
from stationflow.storage.workspace import Workspace

log = logging.getLogger(__name__)

FORECAST_TABLE = "station_forecast"

_INCREMENTS_SCHEMA = (
    "ymd string, stt_id string, hh string, daily_sum bigint, daily_cnt bigint"
)
_OPEN_INCREMENTS = "_open_days"


def applied_days(table: VersionedTable) -> list[str]:
    """Return the days included in the statistics, in ascending order."""
    return sorted(table.snapshot().notes.get("day_types", {}))


def apply_days(
    table: VersionedTable,
    history: DataFrame,
    days: Sequence[str],
    holidays: DataFrame,
    max_days: int | None = None,
    still_open: bool = False,
) -> list[str]:
    """Merge up to ``max_days`` pending ``days`` into the statistics, oldest first, and return the days applied.

    With ``still_open``, a day's partial data is added once. The remainder is added when it is applied as closed.
    """
    _require_calendar(holidays)
    snapshot = table.snapshot()
    applied, open_days = snapshot.notes.get("day_types", {}), snapshot.notes.get(
        "open_days", {}
    )
    pending = sorted(
        day
        for day in set(days)
        if day not in applied or (day in open_days and not still_open)
    )[:max_days]
    if pending:
        _warn_on_invalid_dates(pending)
        day_types = _day_types(pending, holidays) | applied
        increments = hourly_sums(history.filter(col("ymd").isin(pending)))
        open_days = {
            day: dir_name for day, dir_name in open_days.items() if day not in pending
        }
        if still_open:
            increments_dir = (table.folder / _OPEN_INCREMENTS).new_child("share-")
            increments.write.parquet(increments_dir.path)
            increments = history.sparkSession.read.schema(_INCREMENTS_SCHEMA).parquet(
                increments_dir.path
            )
            open_days |= dict.fromkeys(pending, increments_dir.name)
        net_increments = increments.unionByName(
            _negated(_open_day_increments(table, snapshot, pending))
        )
        merged_df = add_increments(
            snapshot.rows,
            net_increments.withColumn("day_type", _day_type_column(day_types)),
        )
        table.publish(merged_df, snapshot, day_types=day_types, open_days=open_days)
    log.info("days added to the statistics: %s", ", ".join(pending) or "none")
    return pending


def _require_calendar(holidays: DataFrame | None) -> None:
    if holidays is None:
        raise ValueError(
            "a holiday calendar is needed; pass an empty one to count only weekends as days off"
        )


def _day_types(days: Sequence[str], holidays: DataFrame) -> dict[str, str]:
    days_df = holidays.sparkSession.sql("SELECT 1").select(
        explode(lit(days).cast("array<string>")).alias("ymd")
    )
    return dict(with_day_type(days_df, holidays).collect())


def _day_type_column(day_types: dict[str, str]) -> Column:
    days_off = [day for day, day_type in day_types.items() if day_type == DAY_OFF]
    return when(col("ymd").isin(days_off), DAY_OFF).otherwise(WEEKDAY)


def _open_day_increments(
    table: VersionedTable, snapshot: Snapshot, days: Collection[str]
) -> DataFrame:
    """Read the stored increments for any of ``days`` that were applied while still open."""
    dir_by_day = {
        day: dir_name
        for day, dir_name in snapshot.notes.get("open_days", {}).items()
        if day in days
    }
    if not dir_by_day:
        return empty_dataframe(table.spark, _INCREMENTS_SCHEMA)
    paths = {
        (table.folder / _OPEN_INCREMENTS / dir_name).path
        for dir_name in dir_by_day.values()
    }
    return (
        table.spark.read.schema(_INCREMENTS_SCHEMA)
        .parquet(*paths)
        .filter(col("ymd").isin(list(dir_by_day)))
    )


def _negated(increments: DataFrame) -> DataFrame:
    return increments.withColumns(
        {name: -col(name) for name in ("daily_sum", "daily_cnt")}
    )


def _warn_on_invalid_dates(days: Sequence[str]) -> None:
    for day in days:
        try:
            datetime.strptime(day, "%Y%m%d")
        except ValueError:
            log.warning(
                "the lake has a day %r that is no date; it counts as a weekday", day
            )


def _discover_lake_days(
    workspace: Workspace, holidays: DataFrame, prior: DataFrame | None
) -> tuple[DataFrame, list[str]]:
    """Return the lake table and its days. Nothing is modified if the refresh fails or the calendar is missing."""
    _require_calendar(holidays)
    lake = workspace.lake()
    lake.refresh()
    workspace.statistics().create(prior)
    return lake.entry.read(), lake.days()


def merge_latest_day(
    workspace: Workspace, holidays: DataFrame, prior: DataFrame | None = None
) -> list[str]:
    """Merge the lake's latest, possibly partial, day. Runs daily; `merge_closed_days` adds rows that arrive later.

    If the statistics table does not exist, it is initialized from ``prior``.
    """
    history, days = _discover_lake_days(workspace, holidays, prior)
    return apply_days(
        workspace.statistics(), history, days[-1:], holidays, still_open=True
    )


def merge_closed_days(
    workspace: Workspace,
    holidays: DataFrame,
    prior: DataFrame | None = None,
    max_days: int | None = None,
) -> list[str]:
    """Merge or finalize every day except the latest, which is still being written. Catches up on missed runs."""
    history, days = _discover_lake_days(workspace, holidays, prior)
    return apply_days(workspace.statistics(), history, days[:-1], holidays, max_days)


def restate(
    table: VersionedTable, history: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Subtract the lake's duplicate rows from the statistics, once per closed day, and return the changes.

    Each day's data must be unchanged since it was applied, so run this before deduplicating the lake.
    """
    snapshot = table.snapshot()
    closed_days = sorted(
        snapshot.notes.get("day_types", {}).keys() - snapshot.notes.get("open_days", {})
    )
    pending = sorted(set(closed_days) - set(snapshot.notes.get("restated_days", [])))
    changes = materialize(
        duplicate_corrections(
            snapshot.rows, history.filter(col("ymd").isin(pending)), holidays
        )
    )
    if pending:
        corrections = changes.selectExpr(
            *STATS_KEY,
            "new_sum - old_sum AS daily_sum",
            "new_cnt - old_cnt AS daily_cnt",
        )
        table.publish(
            add_increments(snapshot.rows, corrections),
            snapshot,
            restated_days=closed_days,
        )
    return changes


def reclassify(
    table: VersionedTable, history: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Move increments between day types after a calendar correction, reading only the affected days.

    Returns the amounts moved and the new totals for both day types, per station and hour. Days that are no
    longer in the lake cannot be reclassified and are logged.
    """
    _require_calendar(holidays)
    snapshot = table.snapshot()
    old_types = snapshot.notes.get("day_types", {})
    changed_types = dict(
        _day_types(list(old_types), holidays).items() - old_types.items()
    )
    increments = materialize(
        _applied_increments(table, snapshot, history, changed_types.keys())
    )
    moved_days = distinct_days(increments)
    if missing_days := changed_types.keys() - moved_days:
        log.warning(
            "days that are no longer in the lake keep their type: %s",
            ", ".join(sorted(missing_days)),
        )
    if moved_days:
        new_types = old_types | {day: changed_types[day] for day in moved_days}
        reversals = _negated(increments).withColumn(
            "day_type", _day_type_column(old_types)
        )
        corrections = reversals.unionByName(
            increments.withColumn("day_type", _day_type_column(new_types))
        )
        table.publish(
            add_increments(snapshot.rows, corrections), snapshot, day_types=new_types
        )

    keys = ["stt_id", "hh"]
    moved_df = increments.groupBy(*keys).agg(
        F.sum("daily_sum").alias("moved_sum"), F.sum("daily_cnt").alias("moved_cnt")
    )
    total_exprs = [
        expr(f"sum(IF(day_type = '{day_type}', {column}, 0)) AS {prefix}_{suffix}")
        for prefix, day_type in (("weekday", WEEKDAY), ("day_off", DAY_OFF))
        for suffix, column in (("sum", "sum_prk_cnt"), ("cnt", "total_data_cnt"))
    ]
    return moved_df.filter("moved_cnt > 0").join(
        table.read().groupBy(*keys).agg(*total_exprs), keys
    )


def _applied_increments(
    table: VersionedTable, snapshot: Snapshot, history: DataFrame, days: Set[str]
) -> DataFrame:
    """Return the increments applied for ``days``: partial if open, deduplicated if restated, otherwise in full."""
    restated_days = days & set(snapshot.notes.get("restated_days", []))
    full_days = days - restated_days - snapshot.notes.get("open_days", {}).keys()
    increments = hourly_sums(history.filter(col("ymd").isin(full_days))).unionByName(
        _open_day_increments(table, snapshot, days)
    )
    return increments.unionByName(
        hourly_sums(distinct_rows(history.filter(col("ymd").isin(restated_days))))
    )


def deliver_days(
    workspace: Workspace,
    df: DataFrame,
    holidays: DataFrame,
    prior: DataFrame | None = None,
) -> None:
    """Append complete days to the lake, then publish the updated statistics. A rerun completes any unfinished step."""
    _require_calendar(holidays)
    lake = workspace.lake()
    table = workspace.statistics()
    lake.create()
    table.create(prior)
    if days := distinct_days(df):
        lake.append(df, f"days-{days[0]}-{days[-1]}")
        apply_days(table, lake.read(days), days, holidays)


def audit_versions(workspace: Workspace) -> DataFrame:
    """Return each retained statistics version, labelled by its last day, with lake row counts up to that day."""
    versions = list(workspace.statistics().kept()) or [
        workspace.statistics().snapshot()
    ]
    lake = workspace.lake()
    hourly_counts = materialize(
        lake.read(lake.days()).groupBy("ymd", "stt_id", "hh").count()
    )

    def audit_version(version: Snapshot) -> DataFrame:
        day_types = version.notes.get("day_types", {})
        last_day = lit(max(day_types, default=None)).cast("string")
        as_of_df = hourly_counts.filter(col("ymd") <= last_day).withColumn(
            "day_type", _day_type_column(day_types)
        )
        lake_counts = as_of_df.groupBy(*STATS_KEY).agg(
            F.sum("count").alias("lake_row_cnt")
        )
        audit_df = version.rows.join(lake_counts, STATS_KEY, "left").fillna(
            0, "lake_row_cnt"
        )
        return audit_df.select(last_day.alias("version_ymd"), "*").filter(
            "version_ymd IS NOT NULL"
        )

    return reduce(DataFrame.unionByName, map(audit_version, versions))


def publish_forecast(workspace: Workspace) -> DataFrame:
    """Publish the statistics with their means as `FORECAST_TABLE`, and return that table."""
    workspace.save(
        FORECAST_TABLE,
        workspace.statistics().read().withColumn("mean_prk_cnt", mean_parked()),
    )
    return workspace.entry(FORECAST_TABLE).read()
