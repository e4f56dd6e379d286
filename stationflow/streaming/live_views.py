"""Incrementally updated views of rents and returns. One `RentReturnStream` can use any number of them as sinks.

The stream never emits a row older than its clock, so the clock is an exact watermark. Results before the
watermark are final and written once; only pending rows are carried over between micro-batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
    window,
)

from stationflow import schemas
from stationflow.analytics.statistics import (
    STATS_KEY,
    add_increments,
    daily_increments,
    mean_parked,
    with_day_type,
)
from stationflow.functions.times import from_seconds, hour_start, to_seconds
from stationflow.operators.ranking import greatest_per_key
from stationflow.operators.sequences import with_next, with_previous
from stationflow.storage.scratch import cached
from stationflow.storage.workspace import Workspace
from stationflow.streaming.feed_batch import FeedBatch
from stationflow.streaming.rent_return import Sink

TREND_WINDOW_DURATION = "30 minutes"
TREND_SLIDE_DURATION = "10 minutes"
STOCK_RECOVERY_THRESHOLD = 3


class LiveStatistics(Sink):
    """Updates the cumulative statistics on every micro-batch instead of once a day.

    Uses a separate table so the daily job, which reads the same rows from the lake, can run independently.
    """

    def __init__(self, workspace: Workspace, prior: DataFrame, holidays: DataFrame):
        self.holidays = holidays
        super().__init__(workspace.table("live_hourly_stats", schemas.HOURLY_STATS))
        self.table.create(prior)

    def write(self, batch: FeedBatch) -> None:
        increments = daily_increments(batch.flows, self.holidays)
        self.table.apply_batch(
            batch.id, lambda statistics: add_increments(statistics, increments)
        )


class SlidingDemand(Sink):
    """Sums rents and returns per station over `TREND_WINDOW_DURATION` windows sliding by `TREND_SLIDE_DURATION`."""

    SCHEMA = (
        "stt_id string, period_start timestamp_ntz, "
        "reading_cnt bigint, rent_total bigint, return_total bigint"
    )

    def __init__(self, workspace: Workspace):
        super().__init__(workspace.batch_table("sliding_demand", self.SCHEMA))

    def write(self, batch: FeedBatch) -> None:
        increments = batch.flows.withColumn(
            "period", window("crt_dttm", TREND_WINDOW_DURATION, TREND_SLIDE_DURATION)
        ).selectExpr(
            "stt_id",
            "period.start AS period_start",
            "1 AS reading_cnt",
            "rent_cnt AS rent_total",
            "return_cnt AS return_total",
        )
        totals = (
            self.table.pending_before(batch.id)
            .unionByName(increments)
            .groupBy("stt_id", "period_start")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("reading_cnt", "rent_total", "return_total")
                ]
            )
        )
        window_end = expr(f"period_start + INTERVAL {TREND_WINDOW_DURATION}")
        self.table.write(
            batch.id, totals, settled=window_end <= from_seconds(batch.clock.last_at)
        )


class ForecastDeviation(Sink):
    """Compares each station's hourly mean stock with the expected mean from the stored statistics."""

    SCHEMA = (
        "stt_id string, ymd string, hh string, hour_start timestamp_ntz, day_type string, "
        "reading_cnt bigint, stock_total bigint, "
        "actual_mean double, expected_mean double, actual_ratio double"
    )

    def __init__(
        self, workspace: Workspace, statistics: DataFrame, holidays: DataFrame
    ):
        self.expected = statistics.select(
            *STATS_KEY, mean_parked().alias("expected_mean")
        )
        self.holidays = holidays
        super().__init__(workspace.batch_table("forecast_deviation", self.SCHEMA))

    def write(self, batch: FeedBatch) -> None:
        group_keys = ["stt_id", "ymd", "hh", "hour_start"]
        increments = (
            batch.flows.filter("lst_prk_cnt IS NOT NULL")
            .withColumn("hour_start", hour_start("crt_dttm"))
            .selectExpr(*group_keys, "1 AS reading_cnt", "lst_prk_cnt AS stock_total")
        )
        hourly_totals = (
            increments.unionByName(
                self.table.pending_before(batch.id).select(*increments.columns)
            )
            .groupBy(*group_keys)
            .agg(
                F.sum("reading_cnt").alias("reading_cnt"),
                F.sum("stock_total").alias("stock_total"),
            )
        )
        deviations = (
            with_day_type(hourly_totals, self.holidays)
            .join(self.expected, STATS_KEY, "left")
            .withColumn("actual_mean", expr("stock_total / reading_cnt"))
            .withColumn("actual_ratio", try_divide("actual_mean", "expected_mean"))
        )
        hour_end = expr("hour_start + INTERVAL 1 HOUR")
        self.table.write(
            batch.id, deviations, settled=hour_end <= from_seconds(batch.clock.last_at)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("hour_start", "stock_total")


class StockoutAlerts(Sink):
    """Raises an alert when a station runs out of bikes and clears it once stock reaches `STOCK_RECOVERY_THRESHOLD`.

    The gap between the thresholds (hysteresis) prevents flapping at a station with a single bike. The alert log
    is append-only. The `open_alerts` table tracks stations that have not yet recovered and is published last.
    """

    SCHEMA = "stt_id string, crt_dttm timestamp_ntz, alert_type string, lst_prk_cnt int, open_s bigint"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace.batch_table("stockout_alerts", self.SCHEMA))
        self.open_alerts = workspace.table(
            "open_alerts", "stt_id string, raised_dttm timestamp_ntz"
        )

    def write(self, batch: FeedBatch) -> None:
        snapshot = self.open_alerts.snapshot()
        if snapshot.includes_batch(batch.id):
            return
        with cached(self._changes(batch, snapshot.rows)) as transitions:
            self.table.write(batch.id, transitions.filter("NOT carried"))
            latest = greatest_per_key(
                transitions, ["stt_id"], ["crt_dttm", "alert_type"]
            )
            still_open = latest.filter("alert_type = 'raised'").withColumnRenamed(
                "crt_dttm", "raised_dttm"
            )
            self.open_alerts.publish(still_open, snapshot, batch_id=batch.id)

    @staticmethod
    def _changes(batch: FeedBatch, open_alerts: DataFrame) -> DataFrame:
        """Return the readings that raise or clear an alert, plus previously open alerts flagged as ``carried``."""
        stock = col("lst_prk_cnt")
        alert_type = when(stock <= 0, "raised").when(
            stock >= STOCK_RECOVERY_THRESHOLD, "cleared"
        )
        prior_alerts = open_alerts.selectExpr(
            "stt_id", "raised_dttm AS crt_dttm", "'raised' AS alert_type"
        )
        events = (
            batch.flows.select(
                "stt_id", "crt_dttm", alert_type.alias("alert_type"), stock
            )
            .filter("alert_type IS NOT NULL")
            .unionByName(prior_alerts, allowMissingColumns=True)
            .withColumns({"at": to_seconds("crt_dttm"), "carried": stock.isNull()})
        )
        events_with_prev = with_previous(
            events, ["stt_id"], ["alert_type"], block=batch.block
        )
        transitions = events_with_prev.filter(
            "alert_type != coalesce(prev_alert_type, 'cleared')"
        )
        open_s = expr("IF(alert_type = 'cleared', at - prev_at, NULL)")
        return with_previous(transitions, ["stt_id"], block=batch.block).withColumn(
            "open_s", open_s
        )


class StationSilences(Sink):
    """Detects per-station reporting gaps that exceed the outage threshold while the feed itself is running.

    A gap is finalized when the station resumes or the session ends. Until then, it extends to the watermark.
    """

    SCHEMA = (
        "stt_id string, last_seen_dttm timestamp_ntz, until_dttm timestamp_ntz, "
        "silent_s bigint, resumed boolean"
    )

    def __init__(self, workspace: Workspace):
        super().__init__(workspace.batch_table("station_silences", self.SCHEMA))

    def write(self, batch: FeedBatch) -> None:
        max_gap_s = batch.clock.max_gap_s
        reports = batch.reports.select("stt_id", "session_at", "at")
        session_ends = batch.ticks.groupBy("session_at").agg(
            F.max("at").alias("session_end_at")
        )
        gap_end = coalesce("next_at", "session_end_at", lit(batch.clock_before.last_at))
        gaps = (
            with_next(reports, ["stt_id", "session_at"], block=batch.block)
            .filter(f"next_at IS NULL OR next_at - at > {max_gap_s}")
            .join(session_ends, "session_at", "left")
            .withColumn("until_at", gap_end)
            .filter(f"until_at - at > {max_gap_s}")
            .withColumns(
                {
                    "last_seen_dttm": from_seconds("at"),
                    "until_dttm": from_seconds("until_at"),
                    "silent_s": expr("until_at - at"),
                    "resumed": isnotnull("next_at"),
                }
            )
        )
        session_ended = col("session_at") != lit(batch.clock.session_at)
        self.table.write(batch.id, gaps, settled=col("resumed") | session_ended)
