"""Commands that read a workspace: lake reports, log audits, forecasts, models and SQL queries."""

import inspect
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.analytics import (
    availability,
    demand,
    forecasts,
    network,
    stations,
    statistics,
)
from stationflow.cli import options
from stationflow.feed import audits, clock, decode, flow
from stationflow.jobs.retention import hourly_history
from stationflow.jobs.statistics import audit_versions
from stationflow.models import clusters, next_hour, rents, true_demand
from stationflow.storage.workspace import Workspace

Report = Callable[..., DataFrame]

REPORTS: dict[str, Report] = {
    "latest-day": demand.latest_day_board,
    "network-totals": demand.network_rollup,
    "top-stations": demand.top_stations,
    "peak-hours": demand.peak_hours,
    "heatmap": demand.heatmap,
    "week-over-week": demand.week_over_week,
    "opening-stock": demand.opening_stock,
    "bulk-moves": demand.bulk_moves,
    "anomalies": demand.anomalies,
    "lost-demand": demand.lost_demand,
    "inconsistent-flows": demand.inconsistent_flows,
    "stockouts": availability.stockout_episodes,
    "stuck-counters": availability.stuck_counters,
    "hourly-stock": availability.time_weighted,
    "stock-grid": availability.resample,
    "stock-quantiles": availability.quantiles,
    "stock-trend": availability.stock_trend,
    "weekday-means": statistics.weekday_means,
    "filled-means": forecasts.fill_from_neighbours,
    "stations": stations.directory,
    "zones": network.zones,
    "rebalancing": network.rebalancing_plan,
    "trips": network.trip_flows,
    "hourly-history": hourly_history,
    "versions": audit_versions,
}
AUDITS: dict[str, Report] = {
    "snapshots": decode.snapshots,
    "faults": decode.faulty_messages,
    "sessions": clock.sessions,
    "state": flow.rebuild_state,
    "parked-fleet": flow.parked_fleet,
    "fields": audits.field_profile,
    "lag": audits.ingest_lag,
    "heavy-senders": audits.heavy_senders,
    "station-versions": stations.attribute_history,
    "rack-occupancy": stations.rack_occupancy,
}
FORECASTS: dict[str, Report] = {
    "station": forecasts.station_forecast,
    "weekday": forecasts.weekday_forecast,
    "area": forecasts.area_forecast,
    "nearest": forecasts.nearest_stocked,
}
MODELS: dict[str, Report] = {
    "usage-clusters": clusters.cluster_stations,
    "hourly-rents": rents.evaluate_rent_model,
    "week-ahead": rents.train_week_ahead,
    "next-hour-stock": next_hour.evaluate_stock_model,
    "stockout-risk": next_hour.evaluate_risk_model,
    "outlook": next_hour.train_outlook,
    "true-demand": true_demand.estimate_true_demand,
}
PREDICTIONS: dict[str, Report] = {
    "week-ahead": rents.week_ahead,
    "outlook": next_hour.outlook,
}


@dataclass
class Inputs:
    """Lazily loaded report inputs. Attribute names must match the report functions' parameter names."""

    workspace: Workspace
    args: Namespace

    def apply(self, report_func: Report) -> DataFrame:
        """Call a report, injecting its required parameters by name. Other inputs are not loaded."""
        parameters = inspect.signature(report_func).parameters.values()
        required_names = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        return report_func(**{name: getattr(self, name) for name in required_names})

    @cached_property
    def history(self) -> DataFrame:
        lake = self.workspace.lake()
        from_day = self.args.from_day
        to_day = self.args.to_day
        return lake.read(
            [day for day in lake.days() if (from_day or day) <= day <= (to_day or day)]
        )

    @property
    def sites(self) -> DataFrame:
        if self.args.stations:
            return stations.sites_from_directory(
                self.workspace.read(self.args.stations)
            )
        return stations.sites(self.history)

    @property
    def statistics(self) -> DataFrame:
        return self.workspace.statistics().read()

    @property
    def holidays(self) -> DataFrame:
        return options.read_parquet(
            self.workspace.spark, self.args.holidays, schemas.HOLIDAY_CALENDAR
        )

    @property
    def requests(self) -> DataFrame:
        return options.read_parquet(
            self.workspace.spark, self.args.requests, schemas.FORECAST_REQUESTS
        )

    @property
    def messages(self) -> DataFrame:
        return options.read_parquet(
            self.workspace.spark, self.args.log, schemas.MESSAGES
        )


def _run_report(spark: SparkSession, args: Namespace, report_func: Report) -> None:
    workspace = options.get_workspace(spark, args)
    result = Inputs(workspace, args).apply(report_func)
    options.output_result(
        workspace.save(args.save_as, result) if args.save_as else result, args
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the lake."""
    _run_report(spark, args, REPORTS[args.name])


def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit an archived message log."""
    _run_report(spark, args, AUDITS[args.name])


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast bike availability for rider requests."""
    _run_report(spark, args, FORECASTS[args.name])


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the lake, save it in the workspace, and output its predictions."""
    _run_report(spark, args, MODELS[args.name])


def predict(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to the lake's most recent days without retraining."""
    _run_report(spark, args, PREDICTIONS[args.name])


def sql(spark: SparkSession, args: Namespace) -> None:
    """Query workspace tables by their unqualified names. No metastore is needed."""
    workspace = options.get_workspace(spark, args)
    for table_name in set(workspace.table_names()) & set(
        re.findall(r"\w+", args.statement)
    ):
        workspace.read(table_name).createOrReplaceTempView(table_name)
    options.output_result(spark.sql(args.statement), args)


def add_commands(subparsers: options.Commands) -> None:
    """Register the reporting subcommands."""
    _add_lake_inputs(_add_report_command(subparsers, report, REPORTS))
    _add_lake_inputs(_add_report_command(subparsers, train, MODELS))
    _add_lake_inputs(_add_report_command(subparsers, predict, PREDICTIONS))
    _add_report_command(subparsers, audit, AUDITS).add_argument(
        "log", help="Parquet message log"
    )

    parser = _add_report_command(subparsers, forecast, FORECASTS)
    parser.add_argument("requests", help="Parquet forecast requests")
    _add_lake_inputs(parser)

    parser = options.add_command(subparsers, sql)
    parser.add_argument("statement")
    options.add_output(parser)


def _add_report_command(
    subparsers: options.Commands, handler: options.Handler, registry: dict[str, Report]
) -> ArgumentParser:
    parser = options.add_command(subparsers, handler)
    options.add_choice(parser, "name", registry)
    parser.add_argument(
        "--save-as",
        metavar="TABLE",
        help="also publish the result as a workspace table",
    )
    options.add_output(parser)
    return parser


def _add_lake_inputs(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--from-day",
        type=options.ymd,
        metavar="YYYYMMDD",
        help="first lake day to read",
    )
    parser.add_argument(
        "--to-day", type=options.ymd, metavar="YYYYMMDD", help="last lake day to read"
    )
    parser.add_argument(
        "--stations",
        metavar="TABLE",
        help="a saved report of stations to take positions from",
    )
    options.add_holidays(parser)
