"""Enforces lake retention: expired days are aggregated into an hourly archive and then dropped.

The archive's metadata (``notes``) lists its days and is published together with its rows. Readers get those days
from the archive and all others from the lake, so no day is double-counted, regardless of when its files are deleted.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from stationflow.functions.calendar import days_before
from stationflow.storage.batches import BatchTable
from stationflow.storage.workspace import Workspace

log = logging.getLogger(__name__)

RETENTION_DAYS = 7
ARCHIVE_TABLE = "hourly_archive"
ARCHIVE_SCHEMA = (
    "stt_id string, ymd string, hh string, row_cnt bigint, rent_total bigint, return_total bigint, "
    "sum_prk_cnt bigint, total_data_cnt bigint"
)


def expire_days(workspace: Workspace, kept_days: int = RETENTION_DAYS) -> list[str]:
    """Archive and drop all but the lake's last ``kept_days`` calendar days. See `Lake.drop_days` for the result.

    A day that has received new rows since it was archived is not dropped.
    """
    lake = workspace.lake()
    archive = _archive_table(workspace)
    lake.refresh()
    days = lake.days()
    expired = {day for day in days if day <= days_before(days[-1], kept_days)}
    archived = _archived_days(archive)
    if pending := expired - set(archived):
        archive.write(
            archive.batch_cnt(),
            _hourly_totals(lake.read(pending)),
            days=sorted([*archived, *pending]),
        )
    log.info("days added to the archive: %s", ", ".join(sorted(pending)) or "none")

    modified = (
        _days_with_new_rows(lake.read(expired - pending), archive.read())
        if expired - pending
        else set()
    )
    if modified:
        log.warning(
            "days that have grown since they were archived are kept: %s",
            ", ".join(sorted(modified)),
        )
    return lake.drop_days(expired - modified)


def hourly_history(workspace: Workspace) -> DataFrame:
    """Return totals per station and hour for all days, with their storage ``tier``: archive or lake."""
    lake = workspace.lake()
    archive = _archive_table(workspace)
    lake_df = _hourly_totals(lake.read(set(lake.days()) - set(_archived_days(archive))))
    totals = (
        archive.read()
        .withColumn("tier", lit("archive"))
        .unionByName(lake_df.withColumn("tier", lit("lake")))
    )
    return totals.select(*lake_df.columns[:3], "tier", *lake_df.columns[3:])


def _archive_table(workspace: Workspace) -> BatchTable:
    return workspace.batch_table(ARCHIVE_TABLE, ARCHIVE_SCHEMA)


def _archived_days(archive: BatchTable) -> list[str]:
    return archive.notes_before(archive.batch_cnt()).get("days", [])


def _hourly_totals(history: DataFrame) -> DataFrame:
    return history.groupBy("stt_id", "ymd", "hh").agg(
        count("*").alias("row_cnt"),
        F.sum("rent_cnt").alias("rent_total"),
        F.sum("return_cnt").alias("return_total"),
        zeroifnull(F.sum("lst_prk_cnt")).alias("sum_prk_cnt"),
        count("lst_prk_cnt").alias("total_data_cnt"),
    )


def _days_with_new_rows(history: DataFrame, archive_df: DataFrame) -> set[str]:
    counts = (
        history.groupBy("ymd")
        .count()
        .join(archive_df.groupBy("ymd").agg(F.sum("row_cnt").alias("summed")), "ymd")
    )
    return {row.ymd for row in counts.filter("count > summed").collect()}
