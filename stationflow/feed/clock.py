"""Sessionizes the poll times shared by all stations and tracks the feed's progress.

A *tick* is a distinct poll time. A gap of more than `MAX_GAP_S` between ticks is an outage. Counts cannot
be compared across an outage, so it starts a new *session*. The first tick with a station in each session
is the *warm-up* tick, which has no previous counts to compare against.

Sessionization needs a global ordering. To avoid sorting every tick in a single task, ticks are bucketed
into *slots* the length of the maximum gap. A slot cannot contain an outage, so only one row per slot has
to be sorted: 144 per day, regardless of the number of stations or messages.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    min_by,
    when,
)

from stationflow.feed.decode import timed_messages
from stationflow.functions.times import from_seconds, period_number
from stationflow.storage.scratch import materialize

# Maximum gap between two polls in a session, in seconds. A longer gap is an outage.
MAX_GAP_S = 600


@dataclass(frozen=True)
class Clock:
    """A feed's progress and session gap threshold. Times are in epoch seconds, or None before the first tick."""

    last_at: int | None = None
    session_at: int | None = None
    warm_up_at: int | None = None
    # Ticks before this are late. Equals ``last_at`` while its messages may still arrive, else ``last_at + 1``.
    open_from: int | None = None
    max_gap_s: int = MAX_GAP_S

    def after(self, ticks: DataFrame) -> "Clock":
        """Return the clock advanced to the latest of ``ticks`` (``at``, ``session_at``, ``warm_up_at``), if any."""
        last_tick = ticks.selectExpr(
            "max(struct(at AS last_at, session_at, warm_up_at))"
        ).first()[0]
        return (
            self
            if last_tick is None
            else replace(self, **last_tick.asDict(), open_from=last_tick.last_at)
        )


def sessionize(intervals: DataFrame, clock: Clock) -> DataFrame:
    """Assign outage-free intervals (``first_at``, ``last_at``, ``first_station_at``) to sessions.

    Resumes from ``clock``. Adds the ``gap_s`` before each interval, and its session's ``session_at`` and
    ``warm_up_at``. All intervals are sorted in a single task, so their number must be bounded.
    """
    time_window = Window.orderBy("first_at")
    gap = col("first_at") - lag("last_at", default=clock.last_at).over(time_window)
    session_start = expr(f"max(IF(gap_s <= {clock.max_gap_s}, NULL, first_at))").over(
        time_window
    )
    prior_warm_up = when(col("session_at") == clock.session_at, clock.warm_up_at)
    first_station_at = F.min("first_station_at").over(Window.partitionBy("session_at"))
    return (
        intervals.withColumn("gap_s", gap)
        .withColumn("session_at", coalesce(session_start, lit(clock.session_at)))
        .withColumn("warm_up_at", coalesce(prior_warm_up, first_station_at))
    )


def with_slot(df: DataFrame, clock: Clock) -> DataFrame:
    """Add ``slot``, the time bucket containing each row's poll time ``at``."""
    return df.withColumn("slot", period_number("at", clock.max_gap_s))


def session_slots(ticks: DataFrame, clock: Clock, *agg_exprs: Column) -> DataFrame:
    """Aggregate ticks (``at``, ``has_station``) by slot, including any ``agg_exprs``, and `sessionize` them."""
    ticks_by_slot = with_slot(ticks, clock).groupBy("slot")
    intervals = ticks_by_slot.agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        expr("min(at) FILTER (WHERE has_station) AS first_station_at"),
        *agg_exprs,
    )
    return sessionize(intervals, clock)


def _logged_ticks(timed_df: DataFrame) -> DataFrame:
    return timed_df.selectExpr("at", "stt_id IS NOT NULL AS has_station")


def logged_slots(timed_df: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Materialize the `session_slots` of all timed messages, including late ones, with ``last_station_at``."""
    last_station_at = expr("max(at) FILTER (WHERE has_station) AS last_station_at")
    return materialize(
        session_slots(
            _logged_ticks(timed_df), Clock(max_gap_s=max_gap_s), last_station_at
        )
    )


def with_session(
    df: DataFrame, slots: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Add ``session_at`` and ``warm_up_at`` by joining the `logged_slots` built with the same ``max_gap_s``."""
    bucketed_df = with_slot(df, Clock(max_gap_s=max_gap_s))
    return bucketed_df.join(
        slots.select("slot", "session_at", "warm_up_at"), "slot", "left"
    ).drop("slot")


def last_session(timed_df: DataFrame, max_gap_s: int = MAX_GAP_S) -> Clock:
    """Return the clock state after all messages in ``timed_df``."""
    clock = Clock(max_gap_s=max_gap_s)
    return clock.after(
        session_slots(_logged_ticks(timed_df), clock).withColumnRenamed("last_at", "at")
    )


def sessions(messages: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Return one row per session in a full message log, numbered from 1, with the preceding outage's duration."""
    ticks = (
        _logged_ticks(timed_messages(messages))
        .groupBy("at")
        .agg(
            bool_or("has_station").alias("has_station"), count("*").alias("message_cnt")
        )
    )
    count_exprs = [
        count("*").alias("tick_cnt"),
        F.sum("message_cnt").alias("message_cnt"),
    ]
    return (
        session_slots(ticks, Clock(max_gap_s=max_gap_s), *count_exprs)
        .withColumn(
            "session_id",
            expr("count_if(first_at = session_at) OVER (ORDER BY first_at)"),
        )
        .groupBy("session_id")
        .agg(
            from_seconds("min(first_at)").alias("first_dttm"),
            from_seconds("max(last_at)").alias("last_dttm"),
            F.sum("tick_cnt").alias("tick_cnt"),
            F.sum("message_cnt").alias("message_cnt"),
            min_by("gap_s", "first_at").alias("gap_before_s"),
            from_seconds("min(warm_up_at)").alias("warm_up_dttm"),
        )
    )
