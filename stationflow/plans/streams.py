"""Plans that replay archived logs through the streaming jobs, restarting the query between batches."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationflow.sources.broker import (
    FEED_BATCH_LIMIT,
    LOG_POSITION_COLUMNS,
    Subscription,
)
from stationflow.sources.replay import Replay, replay_table
from stationflow.sources.tables import read_table, read_tables, read_uploads
from stationflow.storage.workspace import Workspace
from stationflow.streaming import boards, ingest, live_views, monitoring
from stationflow.streaming.outcomes import ForecastOutcomes
from stationflow.streaming.rent_return import RentReturnStream, Sink, lake_stream
from stationflow.streaming.runner import MicroBatchJob, run_replay, run_stream
from stationflow.streaming.subscription import SubscribedFeed

log = logging.getLogger(__name__)

ALLOWED_LATENESS_S = 600

_FORECAST_INPUTS = ("prior_hourly_stats", "holiday_calendar")


def _run_job_and_read(
    job: MicroBatchJob | monitoring.LateMessages,
    data_dir: str,
    name: str = "station_messages",
) -> DataFrame:
    run_replay(job.writer, replay_table(job.workspace, data_dir, name))
    return job.read()


def _run_view_and_read(workspace: Workspace, view: Sink, data_dir: str) -> DataFrame:
    run_replay(
        RentReturnStream(workspace, [view]).writer, replay_table(workspace, data_dir)
    )
    return view.read()


def stream_rent_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rentals and returns from the station snapshot stream and write them to a lake."""
    workspace = Workspace.scratch(spark)
    run_replay(lake_stream(workspace).writer, replay_table(workspace, data_dir))
    return workspace.lake().read()


def stream_hold_back(
    spark: SparkSession, data_dir: str, lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Stream rentals and returns into a lake, buffering each poll to allow for late snapshots.

    A poll is finalized after ``lateness_s`` seconds (ten minutes by default).
    """
    workspace = Workspace.scratch(spark)
    stream = lake_stream(workspace, hold_back_s=lateness_s)
    run_replay(stream.writer, replay_table(workspace, data_dir))
    stream.finish()
    return workspace.lake().read()


def stream_resume_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rentals and returns into a lake, resuming from the bike counts saved by a previous run."""
    workspace = Workspace.scratch(spark)
    stream = lake_stream(workspace)
    stream.start_from(read_table(spark, data_dir, "saved_state"))
    run_replay(stream.writer, replay_table(workspace, data_dir))
    return workspace.lake().read()


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cumulative statistics from the feed."""
    workspace = Workspace.scratch(spark)
    view = live_views.LiveStatistics(
        workspace, *read_tables(spark, data_dir, *_FORECAST_INPUTS)
    )
    return _run_view_and_read(workspace, view, data_dir)


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rentals and returns per station over 30-minute windows sliding every 10 minutes."""
    workspace = Workspace.scratch(spark)
    return _run_view_and_read(workspace, live_views.SlidingDemand(workspace), data_dir)


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts when a station runs out of bikes and when it recovers."""
    workspace = Workspace.scratch(spark)
    return _run_view_and_read(workspace, live_views.StockoutAlerts(workspace), data_dir)


def stream_station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stations that stop reporting while the feed is still active."""
    workspace = Workspace.scratch(spark)
    return _run_view_and_read(
        workspace, live_views.StationSilences(workspace), data_dir
    )


def stream_forecast_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's live hourly availability with its forecast."""
    workspace = Workspace.scratch(spark)
    view = live_views.ForecastDeviation(
        workspace, *read_tables(spark, data_dir, *_FORECAST_INPUTS)
    )
    return _run_view_and_read(workspace, view, data_dir)


def stream_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual availability at each request's station and target time."""
    workspace = Workspace.scratch(spark)
    outcomes = ForecastOutcomes(
        workspace, *read_tables(spark, data_dir, *_FORECAST_INPUTS)
    )
    requests = replay_table(
        workspace, data_dir, "forecast_requests", order="requested_at"
    )
    run_replay(outcomes.writer, replay_table(workspace, data_dir), requests)
    return outcomes.read()


def stream_station_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest bike and rack counts for each station."""
    return _run_job_and_read(boards.StationBoard(Workspace.scratch(spark)), data_dir)


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots that arrived after a newer poll, with their lateness."""
    return _run_job_and_read(
        monitoring.LateMessages(Workspace.scratch(spark)), data_dir
    )


def stream_batch_metrics(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Count the messages and distinct poll times in each micro-batch of the feed."""
    workspace = Workspace.scratch(spark)
    metrics = monitoring.BatchMetrics(workspace)
    messages = read_table(spark, data_dir, "station_messages")
    run_replay(
        metrics.writer,
        Replay(workspace, "station_messages", messages, batch_limit=batch_limit),
    )
    return metrics.read()


def stream_broker_subscription(
    spark: SparkSession, data_dir: str, batch_limit: int = FEED_BATCH_LIMIT
) -> DataFrame:
    """Stream the feed into a lake from the earliest offsets, with up to ``batch_limit`` messages per batch.

    Subscribes to the broker configured in the session. If none is configured, logs a warning and replays
    the archived log with the same limit (10,000 by default). Expired offsets are logged and skipped.
    """
    workspace = Workspace.scratch(spark)
    subscription = Subscription.from_session(spark)
    feed = SubscribedFeed(workspace, batch_limit if subscription else None, batch_limit)
    if subscription:
        log.info(
            "reading the topic %s from %s", subscription.topic, subscription.servers
        )
        run_stream(
            feed.writer(replace(subscription, batch_limit=batch_limit).read(spark))
        )
    else:
        log.warning("the session names no broker, so the archived log is replayed")
        messages = read_table(spark, data_dir, "station_messages")
        feed.replay(
            Replay(
                workspace,
                "feed",
                messages,
                batch_limit=batch_limit,
                ties=LOG_POSITION_COLUMNS,
            )
        )
    feed.stream.finish()
    totals = feed.ledger.read().selectExpr(
        "zeroifnull(sum(message_cnt))", "zeroifnull(sum(skipped_cnt))"
    )
    log.info("%d messages received, %d offsets skipped", *totals.first())
    return workspace.lake().read()


def stream_person_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stream of member profiles into a table."""
    workspace = Workspace.scratch(spark)
    run_replay(
        partial(ingest.ingest_persons, workspace),
        replay_table(workspace, data_dir, "person_messages"),
    )
    return workspace.entry(ingest.PERSON_TABLE).read()


def stream_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each key and value in the profile stream to untruncated text for inspection."""
    workspace = Workspace.scratch(spark)
    run_replay(
        partial(ingest.tap_to_table, workspace),
        replay_table(workspace, data_dir, "person_messages"),
    )
    return workspace.entry(ingest.TAP_TABLE).read()


def stream_person_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running member profile counts and age statistics by country and city."""
    return _run_job_and_read(
        boards.Demographics(Workspace.scratch(spark)), data_dir, "person_messages"
    )


def stream_skill_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update job posting counts per skill as CSV files are uploaded."""
    workspace = Workspace.scratch(spark)
    skill_counts = boards.SkillCounts(
        workspace, *read_tables(spark, data_dir, "job_skills", "skills")
    )
    run_replay(
        skill_counts.writer,
        Replay(
            workspace, "uploads", read_uploads(spark, data_dir, "job_skills"), "file_id"
        ),
    )
    return skill_counts.read()
