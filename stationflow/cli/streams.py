"""Commands that run streaming jobs."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.cli import options
from stationflow.jobs import statistics
from stationflow.sources.broker import FEED_BATCH_LIMIT, TAP_BATCH_LIMIT
from stationflow.sources.files import read_csv, read_parquet_stream, read_whole_files
from stationflow.storage.workspace import Workspace
from stationflow.streaming import boards, ingest, live_views, monitoring
from stationflow.streaming.intake import OrderedJob
from stationflow.streaming.outcomes import ForecastOutcomes
from stationflow.streaming.rent_return import Sink, lake_stream
from stationflow.streaming.runner import run_stream

VIEWS = {
    "sliding-demand": live_views.SlidingDemand,
    "stockout-alerts": live_views.StockoutAlerts,
    "station-silences": live_views.StationSilences,
}
STATISTICS_VIEWS = {
    "hourly-stats": live_views.LiveStatistics,
    "forecast-deviation": live_views.ForecastDeviation,
}
MONITORS = {
    "station-board": boards.StationBoard,
    "batch-metrics": monitoring.BatchMetrics,
    "offsets": monitoring.SubscriptionLedger,
    "demographics": boards.Demographics,
}


def _finish(job: OrderedJob, args: Namespace) -> None:
    if not (args.follow or args.more_to_come):
        job.finish()


def _statistics_and_holidays(
    workspace: Workspace, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    holidays, prior_stats = options.statistics_inputs(workspace.spark, args)
    workspace.statistics().create(prior_stats)
    return workspace.statistics().read(), holidays


def _view(name: str, workspace: Workspace, args: Namespace) -> Sink:
    if name in VIEWS:
        return VIEWS[name](workspace)
    if not (args.holidays or args.no_holidays):
        raise SystemExit(f"the view {name} needs --holidays or --no-holidays")
    return STATISTICS_VIEWS[name](workspace, *_statistics_and_holidays(workspace, args))


def rent_return(spark: SparkSession, args: Namespace) -> None:
    """Derive rentals and returns from a stream of station snapshots and write them to the lake."""
    workspace = options.get_workspace(spark, args)
    views = [_view(name, workspace, args) for name in args.views]
    stream = lake_stream(
        workspace,
        *views,
        max_gap_s=args.max_gap,
        hold_back_s=args.hold_back,
        broker_limit=options.broker_limit(args),
    )
    if args.saved_state:
        stream.start_from(
            options.read_parquet(spark, args.saved_state, schemas.SAVED_STATE)
        )
    options.run_on_messages(stream.writer, "rent-return", workspace, args)
    _finish(stream, args)


def service(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline: stream into the lake, merge closed days, and publish the forecast table."""
    workspace = options.get_workspace(spark, args)
    if args.history:
        workspace.lake().append(
            options.read_parquet(spark, args.history, schemas.RENT_HISTORY), "history"
        )
    rent_return(spark, args)
    statistics.merge_closed_days(workspace, *options.statistics_inputs(spark, args))
    statistics.publish_forecast(workspace)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Update a monitoring table from a message stream."""
    workspace = options.get_workspace(spark, args)
    if args.table in MONITORS:
        options.run_on_messages(
            MONITORS[args.table](workspace).writer, args.table, workspace, args
        )
    else:
        late_message_monitor = monitoring.LateMessages(
            workspace, options.broker_limit(args)
        )
        options.run_on_messages(
            late_message_monitor.writer, args.table, workspace, args
        )
        _finish(late_message_monitor, args)


def forecast_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Join a stream of forecast requests with the feed. Requires a dedicated workspace."""
    workspace = options.get_workspace(spark, args)
    job = ForecastOutcomes(
        workspace,
        *_statistics_and_holidays(workspace, args),
        options.broker_limit(args),
    )
    requests = read_parquet_stream(spark, args.requests, schemas.FORECAST_REQUESTS)
    options.run_on_messages(
        partial(job.writer, requests=requests), "forecast-outcomes", workspace, args
    )
    _finish(job, args)


def person_ingest(spark: SparkSession, args: Namespace) -> None:
    """Flatten a stream of member profiles into a table."""
    workspace = options.get_workspace(spark, args)
    options.run_on_messages(
        partial(ingest.ingest_persons, workspace), "person-ingest", workspace, args
    )


def tap(spark: SparkSession, args: Namespace) -> None:
    """Output the keys and values of a message stream as untruncated text."""
    workspace = options.get_workspace(spark, args)
    if args.to_table:
        options.run_on_messages(
            partial(ingest.tap_to_table, workspace), "table-tap", workspace, args
        )
    else:
        if args.replay:
            args.batch_limit = args.batch_limit or TAP_BATCH_LIMIT
        options.run_on_messages(
            partial(ingest.tap_to_console, workspace), "tap", workspace, args
        )


def skill_uploads(spark: SparkSession, args: Namespace) -> None:
    """Update job posting counts per skill as CSV files arrive in a directory."""
    job_skills = read_csv(spark, args.job_skills, schemas.JOB_SKILLS)
    skills = read_csv(spark, args.skills, schemas.SKILLS)
    job = boards.SkillCounts(options.get_workspace(spark, args), job_skills, skills)
    run_stream(
        job.writer(read_whole_files(spark, args.uploads, streaming=True)), args.follow
    )


def _add_feed_options(parser: ArgumentParser, merges_days: bool) -> None:
    options.add_message_source(parser, FEED_BATCH_LIMIT, can_follow=not merges_days)
    options.add_statistics_inputs(parser, needs_calendar=merges_days)
    options.add_max_gap(parser)
    parser.add_argument(
        "--hold-back",
        type=options.positive,
        default=0,
        metavar="SECONDS",
        help="wait so long for stragglers",
    )
    parser.add_argument(
        "--saved-state",
        help="Parquet station counts to go on from, on the very first start",
    )
    parser.add_argument(
        "--views",
        nargs="+",
        choices=[*VIEWS, *STATISTICS_VIEWS],
        default=[],
        help="live tables to keep",
    )


def add_commands(subparsers: options.Commands) -> None:
    """Register the streaming subcommands."""
    _add_feed_options(options.add_command(subparsers, rent_return), merges_days=False)

    parser = options.add_command(subparsers, service)
    _add_feed_options(parser, merges_days=True)
    parser.add_argument(
        "--history", help="Parquet rows that the lake starts with; loaded once"
    )

    parser = options.add_command(subparsers, watch)
    parser.add_argument("table", choices=[*MONITORS, "late-messages"])
    options.add_message_source(parser, FEED_BATCH_LIMIT)

    parser = options.add_command(subparsers, forecast_outcomes)
    parser.add_argument(
        "requests", help="folder in which Parquet files of requests appear"
    )
    options.add_message_source(parser, FEED_BATCH_LIMIT)
    options.add_statistics_inputs(parser)

    options.add_message_source(options.add_command(subparsers, person_ingest), None)

    parser = options.add_command(subparsers, tap)
    options.add_message_source(parser, TAP_BATCH_LIMIT)
    parser.add_argument(
        "--to-table", action="store_true", help="append to a table instead of printing"
    )

    parser = options.add_command(subparsers, skill_uploads)
    parser.add_argument("job_skills", help="CSV export to start from")
    parser.add_argument("skills", help="CSV list of skill codes")
    parser.add_argument("uploads", help="folder in which further CSV files appear")
    options.add_follow(parser)
