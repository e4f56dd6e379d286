"""Forecasts hourly rentals per station. Uses only calendar features, so it supports any forecast horizon."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from stationflow.analytics.readings import (
    flow_totals,
    last_days,
    with_calendar,
    with_epoch_seconds,
)
from stationflow.analytics.statistics import STATS_KEY
from stationflow.functions.times import HOUR_S, period_number
from stationflow.models.holdout import first_test_ymd
from stationflow.storage.scratch import materialize
from stationflow.storage.workspace import Workspace

MODEL_TABLE = "hourly_rent_model"
MODEL_SCHEMA = (
    "stt_id string, hh string, day_type string, mean_rents double, hour_cnt bigint"
)
# Weight of the prior, as an equivalent number of observed hours.
PRIOR_HOURS = 4
WEEK_HOURS = 7 * 24


@dataclass(frozen=True)
class RentModel:
    """A gamma-Poisson model of rentals per station, hour and day type.

    Each group has few observations, so its mean is shrunk towards a prior: the station's overall mean times
    the network-wide seasonal factor. ``means`` holds all four grouping sets, with nulls in the keys that a
    grouping set does not use.
    """

    means: DataFrame

    @classmethod
    def train(cls, workspace: Workspace, station_hours: DataFrame) -> Self:
        """Fit the model on station hours with a ``rent_total`` column and save it."""
        grouping_sets = [STATS_KEY, ["stt_id"], ["hh", "day_type"], []]
        means = station_hours.groupingSets(grouping_sets, *STATS_KEY).agg(
            avg("rent_total").alias("mean_rents"), count("*").alias("hour_cnt")
        )
        return cls(workspace.save(MODEL_TABLE, means))

    @classmethod
    def load(cls, workspace: Workspace) -> Self:
        """Load the most recently trained model from the workspace."""
        snapshot = workspace.table(MODEL_TABLE, MODEL_SCHEMA).snapshot()
        if snapshot.number == 0:
            raise FileNotFoundError(
                f"{MODEL_TABLE} has not been trained in {workspace.root.path}"
            )
        return cls(snapshot.rows)

    def predict(self, station_hours: DataFrame) -> DataFrame:
        """Add ``predicted_rents`` and ``baseline_rents`` (the station mean, falling back to the network mean)."""
        network_mean = zeroifnull(self._level([]).select("mean_rents").scalar())
        seasonal_factor = coalesce(
            try_divide("network_hour_rents", network_mean), lit(1.0)
        )
        sample_weight = expr(f"coalesce(hour_cnt / (hour_cnt + {PRIOR_HOURS}), 0)")
        prior = col("baseline_rents") * seasonal_factor
        prediction = (
            sample_weight * zeroifnull("mean_rents") + (1 - sample_weight) * prior
        )
        time_keys = ["hh", "day_type"]
        return (
            station_hours.join(
                self._level(time_keys).selectExpr(
                    *time_keys, "mean_rents AS network_hour_rents"
                ),
                time_keys,
                "left",
            )
            .join(
                self._level(["stt_id"]).selectExpr(
                    "stt_id", "mean_rents AS station_rents"
                ),
                "stt_id",
                "left",
            )
            .join(self._level(STATS_KEY), STATS_KEY, "left")
            .withColumn("baseline_rents", coalesce("station_rents", network_mean))
            .select(
                *station_hours.columns,
                "baseline_rents",
                prediction.alias("predicted_rents"),
            )
        )

    def _level(self, keys: list[str]) -> DataFrame:
        condition = " AND ".join(
            f"{key} IS {'NOT NULL' if key in keys else 'NULL'}" for key in STATS_KEY
        )
        return self.means.filter(condition).select(*keys, "mean_rents", "hour_cnt")


def evaluate_rent_model(
    workspace: Workspace, history: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Hold out the last week and return its actual, baseline and predicted hourly rentals."""
    is_test = col("ymd") >= first_test_ymd(history)
    train_df = with_calendar(
        flow_totals(history.filter(~is_test), "day", "hour"), holidays
    )
    test_df = with_calendar(
        flow_totals(history.filter(is_test), "day", "hour"), holidays
    )
    return (
        RentModel.train(workspace, train_df)
        .predict(test_df)
        .selectExpr(
            "stt_id",
            "ymd",
            "hh",
            "rent_total AS actual_rents",
            "baseline_rents",
            "predicted_rents",
        )
    )


def train_week_ahead(
    workspace: Workspace, history: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Train `RentModel` on the full history, save it and return its `week_ahead` forecast."""
    RentModel.train(
        workspace, with_calendar(flow_totals(history, "day", "hour"), holidays)
    )
    return week_ahead(workspace, history, holidays)


def week_ahead(
    workspace: Workspace, history: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Forecast next week's hourly rentals for stations active in the last week, using the saved model.

    Reads only the days that overlap the last week.
    """
    model = RentModel.load(workspace)
    recent = with_epoch_seconds(last_days(history, WEEK_HOURS // 24 + 1))
    stations = materialize(
        recent.groupBy("stt_id").agg(period_number("max(at)", HOUR_S).alias("hour"))
    )
    last_hour = lit(stations.agg(F.max("hour")).first()[0]).cast("bigint")
    active_stations = stations.filter(col("hour") > last_hour - WEEK_HOURS)
    forecast_input = active_stations.withColumn(
        "hour", explode(sequence(last_hour + 1, last_hour + WEEK_HOURS))
    )
    predictions = model.predict(with_calendar(forecast_input, holidays))
    return predictions.select("stt_id", "ymd", "hh", "day_type", "predicted_rents")
