"""Lake maintenance: backfill, repair, deduplication and compaction of hourly partitions."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_distinct,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from stationflow.analytics.readings import (
    POLL_KEY,
    ROW_RANK,
    distinct_days,
    distinct_rows,
)
from stationflow.analytics.statistics import with_day_type
from stationflow.feed.clock import MAX_GAP_S, logged_slots
from stationflow.feed.decode import timed_messages
from stationflow.feed.flow import MAX_CHANGE, days_with_flows, rebuild_flows
from stationflow.operators.joins import broadcast_if_small
from stationflow.storage.lake import PARTITION_COLUMNS, Lake
from stationflow.storage.scratch import materialize

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def backfill(lake: Lake, messages: DataFrame, max_gap_s: int = MAX_GAP_S) -> None:
    """Rebuild rentals and returns from a message log and upsert them by station and poll time."""
    lake.create()
    lake.finish_rewrite()
    rebuilt_df = rebuild_flows(messages, max_gap_s)
    if lake.days():
        written_df = materialize(rebuilt_df)
        _upsert(lake, lake.read(distinct_days(written_df)), written_df)
    else:
        lake.replace_hours(rebuilt_df)
        written_df = lake.read()
    _warn_on_clamped_values(written_df)


def _upsert(lake: Lake, existing_df: DataFrame, updates: DataFrame) -> None:
    """Rewrite the partitions in ``updates``, preserving existing rows for other stations and poll times."""
    partitions = updates.select(*PARTITION_COLUMNS).distinct()
    partition_cnt = partitions.count()
    log.info("hours to rewrite: %d", partition_cnt)
    if partition_cnt:
        affected_df = existing_df.join(
            broadcast_if_small(partitions, partition_cnt),
            PARTITION_COLUMNS,
            "left_semi",
        )
        lake.replace_hours(
            affected_df.join(updates, POLL_KEY, "left_anti").unionByName(updates)
        )


def _warn_on_clamped_values(df: DataFrame) -> None:
    if clamped_cnt := df.filter(
        f"rent_cnt = {MAX_CHANGE} OR return_cnt = {MAX_CHANGE}"
    ).count():
        log.warning(
            "%d changes reach the largest value that can be stored", clamped_cnt
        )


def repair(lake: Lake, messages: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Upsert rows changed by late or corrected snapshots, and return them with their old and new counts.

    Only partitions with changes are rewritten, and their other rows are preserved.
    """
    lake.finish_rewrite()
    # Derive the days to compare from the slots, so the rebuilt rows are used once and never materialized.
    slots = logged_slots(timed_messages(messages), max_gap_s)
    rebuilt_df = rebuild_flows(messages, max_gap_s, slots)
    existing_df = lake.read(distinct_days(days_with_flows(slots)))
    old_counts = existing_df.groupBy(*POLL_KEY).agg(
        F.max(struct(*ROW_RANK)).alias("old")
    )
    is_changed = ~struct(*ROW_RANK).eqNullSafe(col("old"))
    changes = materialize(
        rebuilt_df.join(old_counts, POLL_KEY, "left").filter(is_changed)
    )
    _upsert(lake, existing_df, changes.drop("old"))
    _warn_on_clamped_values(changes)
    return changes.selectExpr(
        "stt_id",
        "crt_dttm",
        "IF(old IS NULL, 'insert', 'update') AS change_type",
        "old.rent_cnt AS old_rent_cnt",
        "old.return_cnt AS old_return_cnt",
        "old.lst_prk_cnt AS old_prk_cnt",
        "rent_cnt AS new_rent_cnt",
        "return_cnt AS new_return_cnt",
        "lst_prk_cnt AS new_prk_cnt",
    )


def write_deduplicated_copy(history: DataFrame, path: str) -> DataFrame:
    """Write a deduplicated copy of the lake to a new folder, partitioned by day and hour, and read it back."""
    deduped_df = distinct_rows(history)
    deduped_df.write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    return (
        history.sparkSession.read.schema(deduped_df.schema)
        .parquet(path)
        .select(*deduped_df.columns)
    )


def compact(lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each closed partition with multiple files, at most once. The latest is still open and is skipped.

    Returns ``ymd``, ``hh``, ``is_closed``, ``files_before`` and ``files_after`` for every partition. Rows are
    shuffled by output file, so a large partition is spread over many tasks.
    """
    lake.finish_rewrite()
    partitions = materialize(lake.files())
    partition_key = concat(*PARTITION_COLUMNS)
    latest_key, partition_cnt = partitions.agg(F.max(partition_key), count("*")).first()
    target_file_cnt = least(
        ceil(col("byte_cnt") / target_file_bytes), col("file_cnt") - 1
    )
    partitions = partitions.withColumns(
        {"is_closed": partition_key < lit(latest_key), "needed": target_file_cnt}
    )

    candidates = partitions.filter(
        "is_closed AND file_cnt > 1 AND NOT is_arranged"
    ).select(*PARTITION_COLUMNS, "needed")
    days = distinct_days(candidates)
    if days:
        source_df = lake.read(days).withColumn(
            "source", xxhash64("_metadata.file_name")
        )
        joined_df = source_df.join(
            broadcast_if_small(candidates, partition_cnt), PARTITION_COLUMNS
        )
        repartitioned_df = joined_df.repartition(
            *PARTITION_COLUMNS, pmod("source", "needed")
        )
        lake.replace_hours(repartitioned_df, arranged=True)

    before_df = partitions.selectExpr(
        *PARTITION_COLUMNS, "is_closed", "file_cnt AS files_before"
    )
    after_df = lake.files().selectExpr(*PARTITION_COLUMNS, "file_cnt AS files_after")
    return before_df.join(after_df, PARTITION_COLUMNS)


def hourly_summary(history: DataFrame) -> DataFrame:
    """Compute control totals per partition, to reconcile a write or rewrite with its input."""
    return history.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("row_cnt"),
        count_distinct("stt_id").alias("station_cnt"),
        F.sum("rent_cnt").alias("rent_total"),
        F.sum("return_cnt").alias("return_total"),
        zeroifnull(F.sum("lst_prk_cnt")).alias("sum_prk_cnt"),
        F.min("crt_dttm").alias("first_dttm"),
        F.max("crt_dttm").alias("last_dttm"),
    )


def daily_totals(lake: Lake, holidays: DataFrame) -> DataFrame:
    """Register the lake table, recover partitions missing from the catalog, and compute daily totals in SQL."""
    lake.refresh()
    totals = lake.spark.sql(f"""
        SELECT ymd,
               bigint(bit_count(bit_or(1 << int(hh)))) AS hour_cnt, -- spares a second count(DISTINCT)
               count(DISTINCT stt_id) AS station_cnt,
               count(*) AS row_cnt,
               sum(rent_cnt) AS rent_total,
               sum(return_cnt) AS return_total
        FROM {lake.entry.name}
        GROUP BY ymd
        """)
    return with_day_type(totals, holidays).select(
        "ymd", "day_type", *totals.columns[1:]
    )
