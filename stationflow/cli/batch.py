"""Commands that run batch jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from stationflow import schemas
from stationflow.analytics.workforce import IT_INDUSTRY
from stationflow.cli import options
from stationflow.jobs import exports, lake, retention, statistics
from stationflow.plans.registry import all_plans
from stationflow.sources.files import read_whole_files
from stationflow.storage.scratch import materialize


def daily_stats(spark: SparkSession, args: Namespace) -> None:
    """Merge the lake's latest day into the statistics, even if it is incomplete."""
    statistics.merge_latest_day(
        options.get_workspace(spark, args), *options.statistics_inputs(spark, args)
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Merge all closed days that are missing from the statistics."""
    holidays, prior_stats = options.statistics_inputs(spark, args)
    statistics.merge_closed_days(
        options.get_workspace(spark, args), holidays, prior_stats, args.max_days
    )


def publish_forecast(spark: SparkSession, args: Namespace) -> None:
    """Publish the means from the statistics as the forecast table."""
    statistics.publish_forecast(options.get_workspace(spark, args))


def restate(spark: SparkSession, args: Namespace) -> None:
    """Restate the statistics to exclude duplicate lake rows."""
    workspace = options.get_workspace(spark, args)
    holidays = options.read_parquet(spark, args.holidays, schemas.HOLIDAY_CALENDAR)
    options.output_result(
        statistics.restate(workspace.statistics(), workspace.lake().read(), holidays),
        args,
    )


def reclassify(spark: SparkSession, args: Namespace) -> None:
    """Apply a late or corrected holiday calendar to the statistics."""
    workspace = options.get_workspace(spark, args)
    holidays = options.read_parquet(spark, args.holidays, schemas.HOLIDAY_CALENDAR)
    options.output_result(
        statistics.reclassify(
            workspace.statistics(), workspace.lake().read(), holidays
        ),
        args,
    )


def deliver_days(spark: SparkSession, args: Namespace) -> None:
    """Load complete days into the lake and publish the updated statistics."""
    history = options.read_parquet(spark, args.rows, schemas.RENT_HISTORY)
    statistics.deliver_days(
        options.get_workspace(spark, args),
        history,
        *options.statistics_inputs(spark, args)
    )


def expire(spark: SparkSession, args: Namespace) -> None:
    """Roll up expired lake partitions into the hourly archive and print the paths that can then be deleted."""
    for path in retention.expire_days(
        options.get_workspace(spark, args), args.keep_days
    ):
        print(path)


def reclaimable(spark: SparkSession, args: Namespace) -> None:
    """Print the old table versions and superseded files that can be deleted."""
    for path in options.get_workspace(spark, args).reclaimable():
        print(path)


def append(spark: SparkSession, args: Namespace) -> None:
    """Append rental and return rows to the lake. Idempotent per delivery name."""
    history = options.read_parquet(spark, args.rows, schemas.RENT_HISTORY)
    options.get_workspace(spark, args).lake().append(history, args.delivery)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the lake rows covered by an archived log, leaving other rows unchanged."""
    messages = options.read_parquet(spark, args.log, schemas.MESSAGES)
    lake.backfill(options.get_workspace(spark, args).lake(), messages, args.max_gap)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Apply late-arriving and corrected snapshots from an archived log to the lake."""
    messages = options.read_parquet(spark, args.log, schemas.MESSAGES)
    options.output_result(
        lake.repair(options.get_workspace(spark, args).lake(), messages, args.max_gap),
        args,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the lake's closed hourly partitions."""
    options.output_result(
        lake.compact(options.get_workspace(spark, args).lake(), args.file_bytes), args
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the lake deduplicated by station and poll time."""
    lake.write_deduplicated_copy(
        options.get_workspace(spark, args).lake().read(), args.target
    )


def register(spark: SparkSession, args: Namespace) -> None:
    """Register the lake and its new partitions in the catalog, then query the table for daily totals."""
    holidays = options.read_parquet(spark, args.holidays, schemas.HOLIDAY_CALENDAR)
    options.output_result(
        lake.daily_totals(options.get_workspace(spark, args).lake(), holidays), args
    )


def headcounts(spark: SparkSession, args: Namespace) -> None:
    """List an industry's companies by their latest headcount."""
    report = exports.headcount_report(
        spark,
        args.employee_counts,
        args.company_industries,
        args.industry,
        not args.smallest_first,
    )
    options.output_result(report, args)


def skill_counts(spark: SparkSession, args: Namespace) -> None:
    """Count job postings per skill."""
    report = exports.skill_report(
        spark,
        args.job_skills,
        args.skills,
        multiline=False if args.single_line else None,
    )
    options.output_result(report, args)


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into a table and quarantine malformed records."""
    files = read_whole_files(spark, args.files)
    exports.load_uploads(options.get_workspace(spark, args), files, args.data_set)


def upsert_headcounts(spark: SparkSession, args: Namespace) -> None:
    """Upsert headcounts from CSV files, keeping the latest record for each company."""
    files = read_whole_files(spark, args.files)
    options.output_result(
        exports.upsert_headcounts(options.get_workspace(spark, args), files), args
    )


def check(spark: SparkSession, args: Namespace) -> None:
    """Smoke-test the cluster setup by publishing a small workspace table and reading it back by name."""
    workspace = options.get_workspace(spark, args)
    sc = spark.sparkContext
    cluster_info = spark.createDataFrame(
        [(spark.version, sc.master, sc.defaultParallelism)],
        "spark string, master string, cores int",
    )
    workspace.save("setup_check", materialize(cluster_info))
    workspace.entry("setup_check").read().show(truncate=False)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a directory of input tables."""
    options.output_result(all_plans()[args.plan](spark, args.data_dir), args)


def add_commands(subparsers: options.Commands) -> None:
    """Register the batch subcommands."""
    _add_statistics_commands(subparsers)
    _add_lake_commands(subparsers)
    _add_export_commands(subparsers)
    options.add_command(subparsers, check)

    parser = options.add_command(subparsers, run, needs_workspace=False)
    options.add_choice(parser, "plan", all_plans())
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    options.add_output(parser)


def _add_statistics_commands(subparsers: options.Commands) -> None:
    options.add_statistics_inputs(
        options.add_command(subparsers, daily_stats), needs_calendar=True
    )

    parser = options.add_command(subparsers, catch_up)
    options.add_statistics_inputs(parser, needs_calendar=True)
    parser.add_argument(
        "--max-days", type=options.positive, help="leave further days to the next run"
    )

    options.add_command(subparsers, publish_forecast)

    for handler in (restate, reclassify):
        parser = options.add_command(subparsers, handler)
        options.add_holidays(parser, required=True)
        options.add_output(parser)

    parser = options.add_command(subparsers, deliver_days)
    parser.add_argument("rows", help="Parquet rows of whole days")
    options.add_statistics_inputs(parser, needs_calendar=True)


def _add_lake_commands(subparsers: options.Commands) -> None:
    parser = options.add_command(subparsers, append)
    parser.add_argument("rows", help="Parquet rows to add")
    parser.add_argument(
        "delivery", help="a name for these rows; a retry uses the same one"
    )

    parser = options.add_command(subparsers, backfill)
    parser.add_argument("log", help="Parquet message log")
    options.add_max_gap(parser)

    parser = options.add_command(subparsers, expire)
    parser.add_argument(
        "--keep-days",
        type=options.positive,
        default=retention.RETENTION_DAYS,
        help="calendar days to keep",
    )
    options.add_command(subparsers, reclaimable)

    options.add_command(subparsers, clean).add_argument(
        "target", help="new folder for the cleaned lake"
    )

    parser = options.add_command(subparsers, register)
    options.add_holidays(parser)
    options.add_output(parser)

    parser = options.add_command(subparsers, repair)
    parser.add_argument("log", help="Parquet message log")
    options.add_max_gap(parser)
    options.add_output(parser)

    parser = options.add_command(subparsers, compact)
    parser.add_argument(
        "--file-bytes",
        type=options.positive,
        default=lake.TARGET_FILE_BYTES,
        help="size to aim at",
    )
    options.add_output(parser)


def _add_export_commands(subparsers: options.Commands) -> None:
    parser = options.add_command(subparsers, headcounts, needs_workspace=False)
    parser.add_argument("employee_counts", help="CSV file or folder")
    parser.add_argument("company_industries", help="CSV file or folder")
    parser.add_argument("--industry", default=IT_INDUSTRY)
    parser.add_argument("--smallest-first", action="store_true")
    options.add_output(parser)

    parser = options.add_command(subparsers, skill_counts, needs_workspace=False)
    parser.add_argument("job_skills", help="CSV file or folder")
    parser.add_argument("skills", help="CSV file or folder")
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="skip the search for quoted line breaks",
    )
    options.add_output(parser)

    parser = options.add_command(subparsers, load_csv)
    parser.add_argument(
        "data_set", choices=["employee_counts", "company_industries", "job_skills"]
    )
    parser.add_argument("files", help="CSV file or folder")

    parser = options.add_command(subparsers, upsert_headcounts)
    parser.add_argument("files", help="CSV file or folder")
    options.add_output(parser)
