"""Shared CLI options and helpers that resolve them into workspaces, inputs and outputs."""

import argparse
import hashlib
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stationflow import schemas
from stationflow.feed.clock import MAX_GAP_S
from stationflow.sources.broker import LOG_POSITION_COLUMNS, Subscription
from stationflow.sources.files import read_parquet_stream
from stationflow.sources.replay import Replay
from stationflow.sources.tables import empty_dataframe
from stationflow.storage.versioned import RETAINED_VERSIONS
from stationflow.storage.workspace import DEFAULT_DATABASE, Workspace
from stationflow.streaming.runner import run_replay, run_stream

Commands = argparse._SubParsersAction
Handler = Callable[[SparkSession, Namespace], None]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def positive(text: str) -> int:
    """Parse a positive integer argument."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"expected a number above zero, got {text}")
    return int(text)


def ymd(text: str) -> str:
    """Validate a date argument and return it in the lake's ``YYYYMMDD`` partition format."""
    return datetime.strptime(text, "%Y%m%d").strftime("%Y%m%d")


def add_command(
    subparsers: Commands, handler: Handler, needs_workspace: bool = True
) -> ArgumentParser:
    """Register a subcommand named after its handler, using the handler's docstring as help text."""
    description = inspect.getdoc(handler)
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(name, help=description, description=description)
    parser.set_defaults(run=handler)
    if needs_workspace:
        parser.add_argument(
            "--root", required=True, help="workspace folder on shared storage"
        )
        parser.add_argument(
            "--database",
            default=DEFAULT_DATABASE,
            help="catalog database for its tables",
        )
        parser.add_argument(
            "--lake",
            help="an existing lake folder to use instead of the workspace's own",
        )
        parser.add_argument(
            "--keep-versions",
            type=positive,
            default=RETAINED_VERSIONS,
            help="versions to keep per table",
        )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--log-level", choices=["debug", "info", "warning", "error"], default="info"
    )
    return parser


def add_choice(
    parser: ArgumentParser, name: str, registry: Mapping[str, Callable]
) -> None:
    """Add an argument that selects a function from ``registry``, listing each docstring summary in the help."""
    width = max(map(len, registry)) + 2
    lines = [
        f"  {key:{width}}{inspect.getdoc(func).splitlines()[0]}"
        for key, func in registry.items()
    ]
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join([f"{name.upper()} is one of:", *lines])
    parser.add_argument(name, choices=registry, metavar=name.upper())


def get_workspace(spark: SparkSession, args: Namespace) -> Workspace:
    """Return the workspace specified by the command-line arguments."""
    return Workspace(spark, args.root, args.database, args.lake, args.keep_versions)


def read_parquet(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    """Read a Parquet input, or return an empty DataFrame if no path is given."""
    return (
        spark.read.schema(schema).parquet(path)
        if path
        else empty_dataframe(spark, schema)
    )


def add_max_gap(parser: ArgumentParser) -> None:
    """Add ``--max-gap``."""
    parser.add_argument(
        "--max-gap",
        type=positive,
        default=MAX_GAP_S,
        metavar="SECONDS",
        help="longer pauses are outages",
    )


def add_holidays(parser: ArgumentParser, required: bool = False) -> None:
    """Add ``--holidays`` and ``--no-holidays``. Jobs that persist day types set ``required`` to force a choice."""
    calendar_group = parser.add_mutually_exclusive_group(required=required)
    calendar_group.add_argument("--holidays", help="Parquet calendar of days off")
    calendar_group.add_argument(
        "--no-holidays", action="store_true", help="only weekends are days off"
    )


def add_statistics_inputs(parser: ArgumentParser, needs_calendar: bool = False) -> None:
    """Add the options that `statistics_inputs` reads."""
    add_holidays(parser, needs_calendar)
    parser.add_argument(
        "--prior",
        help="Parquet statistics to start from, if the workspace has none yet",
    )


def statistics_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Read the holiday calendar and the prior statistics."""
    holidays = read_parquet(spark, args.holidays, schemas.HOLIDAY_CALENDAR)
    return holidays, read_parquet(spark, args.prior, schemas.HOURLY_STATS)


def add_follow(parser: ArgumentParser) -> None:
    """Add ``--follow``."""
    parser.add_argument(
        "--follow", action="store_true", help="keep running once caught up"
    )


def add_message_source(
    parser: ArgumentParser, broker_batch_limit: int | None, can_follow: bool = True
) -> None:
    """Add the options that `run_on_messages` reads."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="read a topic of a broker",
    )
    source_group.add_argument(
        "--folder", help="read Parquet files of messages as they appear, oldest first"
    )
    source_group.add_argument(
        "--replay", help="replay an archived Parquet log in its order of arrival"
    )
    parser.add_argument(
        "--batch-limit",
        type=positive,
        help="messages or, with --folder, files per batch",
    )
    parser.add_argument(
        "--start-at",
        choices=["earliest", "latest"],
        default="earliest",
        help="where a new subscription begins",
    )
    parser.add_argument(
        "--more-to-come",
        action="store_true",
        help="keep waiting messages for a later run instead of releasing them",
    )
    parser.set_defaults(broker_batch_limit=broker_batch_limit, follow=False)
    if can_follow:
        add_follow(parser)


def broker_limit(args: Namespace) -> int | None:
    """Return the Kafka batch size limit, or None if there is no limit or the source is not Kafka."""
    return (args.batch_limit or args.broker_batch_limit) if args.kafka else None


def run_on_messages(
    job: Callable[[DataFrame], DataStreamWriter],
    job_name: str,
    workspace: Workspace,
    args: Namespace,
) -> None:
    """Run a streaming job on the source selected with the `add_message_source` options."""
    spark = workspace.spark
    if args.replay:
        path_hash = hashlib.sha256(args.replay.encode()).hexdigest()[:16]
        messages = read_parquet(spark, args.replay, schemas.MESSAGES)
        run_replay(
            job,
            Replay(
                workspace,
                f"{job_name}-{path_hash}",
                messages,
                batch_limit=args.batch_limit,
                ties=LOG_POSITION_COLUMNS,
            ),
        )
    elif args.folder:
        run_stream(
            job(
                read_parquet_stream(
                    spark, args.folder, schemas.MESSAGES, args.batch_limit
                )
            ),
            args.follow,
        )
    else:
        subscription = Subscription(*args.kafka, broker_limit(args), args.start_at)
        run_stream(job(subscription.read(spark)), args.follow)


def add_output(parser: ArgumentParser) -> None:
    """Add the options that `output_result` reads."""
    parser.add_argument(
        "--output", help="new Parquet folder for the result; else its top is printed"
    )
    parser.add_argument("--show", type=int, default=20, help="rows to print")


def output_result(result: DataFrame, args: Namespace) -> None:
    """Write the result to Parquet if ``--output`` is set; otherwise print its first rows."""
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
