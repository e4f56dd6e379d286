"""What the next hour brings: a station's mean stock, and the risk that it runs empty.

Both models start from the station's state at the end of an hour and add its *habits*: what usually happened
there at the coming hour on that type of day. A model is one table, the habits, with the regression's
weights in its notes.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    max_by,
    when,
)

from stationflow.analytics.readings import (
    last_days,
    stock_readings,
    with_calendar,
    with_epoch_seconds,
)
from stationflow.analytics.statistics import STATS_KEY
from stationflow.functions.times import HOUR_S, period_number
from stationflow.models.holdout import first_test_ymd
from stationflow.storage.scratch import cached, materialize
from stationflow.storage.versioned import VersionedTable
from stationflow.storage.workspace import Workspace

# Habits are shrunk as if this many more uneventful hours had been seen.
PRIOR_HOURS = 2


def aggregate_station_hours(history: DataFrame) -> DataFrame:
    """Per station and hour, the number of readings and their total, mean, lowest and last stock."""
    return (
        stock_readings(history)
        .groupBy("stt_id", "day", "hour")
        .agg(
            count("*").alias("reading_cnt"),
            F.sum("lst_prk_cnt").alias("stock_total"),
            avg("lst_prk_cnt").alias("mean_stock"),
            F.min("lst_prk_cnt").alias("low_stock"),
            max_by("lst_prk_cnt", "at").alias("last_stock"),
        )
    )


def build_next_hour_examples(hours: DataFrame, holidays: DataFrame) -> DataFrame:
    """For every station hour, a case about the next one, with ``actual_mean`` and ``actual_low`` if known."""
    in_order = Window.partitionBy("stt_id").orderBy("hour")
    follows = lead("hour").over(in_order) == col("hour") + 1
    cases = hours.select(
        "stt_id",
        expr("hour + 1 AS hour"),
        expr("last_stock AS prev_prk_cnt"),
        expr("mean_stock AS prev_mean"),
        expr("low_stock AS prev_low"),
        when(follows, lead("mean_stock").over(in_order)).alias("actual_mean"),
        when(follows, lead("low_stock").over(in_order)).alias("actual_low"),
    )
    return with_calendar(cases, holidays)


@dataclass(frozen=True)
class _SeasonalRegressionModel(ABC):
    """A regression of `LABEL` on `FEATURES`, which may use ``usual_<name>`` for each of the `HABITS`."""

    TABLE: ClassVar[str]
    LABEL: ClassVar[str]
    HABITS: ClassVar[dict[str, str]]
    FEATURES: ClassVar[list[str]]

    habits: DataFrame
    intercept: float
    weights: list[float]

    @classmethod
    @abstractmethod
    def _estimator(cls) -> LinearRegression | LogisticRegression:
        """The regression to fit."""

    @classmethod
    def _table(cls, workspace: Workspace) -> VersionedTable:
        totals = ", ".join(f"{name}_total double" for name in cls.HABITS)
        return workspace.table(
            cls.TABLE,
            f"stt_id string, hh string, day_type string, case_cnt bigint, {totals}",
        )

    @classmethod
    def train(cls, workspace: Workspace, cases: DataFrame) -> Self:
        """Fit the model to cases with a known outcome and save it. Without any, all weights are zero.

        A case's own outcome is left out of its habits. Otherwise the regression would trust them too much.
        """
        slot = Window.partitionBy(*STATS_KEY)
        others = count("*").over(slot) - 1 + PRIOR_HOURS
        outcomes = {
            name: expr(f"double({outcome})") for name, outcome in cls.HABITS.items()
        }
        usual = {
            f"usual_{name}": (F.sum(own).over(slot) - own) / others
            for name, own in outcomes.items()
        }
        examples = cases.withColumns(usual).select(
            array_to_vector(array(*cls._features())).alias("features"),
            expr(f"double({cls.LABEL}) AS label"),
        )

        intercept = 0.0
        weights = [0.0] * len(cls.FEATURES)
        with cached(examples):
            if not examples.isEmpty():
                fitted = cls._estimator().fit(examples)
                intercept, weights = (
                    fitted.intercept,
                    fitted.coefficients.toArray().tolist(),
                )

        totals = [
            F.sum(outcome).alias(f"{name}_total") for name, outcome in outcomes.items()
        ]
        habits = cases.groupBy(*STATS_KEY).agg(count("*").alias("case_cnt"), *totals)
        table = cls._table(workspace)
        table.publish(habits, table.snapshot(), intercept=intercept, weights=weights)
        return cls.load(workspace)

    @classmethod
    def load(cls, workspace: Workspace) -> Self:
        """The model that was last trained in the workspace."""
        saved = cls._table(workspace).snapshot()
        if saved.number == 0:
            raise FileNotFoundError(
                f"{cls.TABLE} has not been trained in {workspace.root.path}"
            )
        return cls(saved.rows, saved.notes["intercept"], saved.notes["weights"])

    @classmethod
    def _features(cls) -> list[Column]:
        return [expr(f"double({feature})") for feature in cls.FEATURES]

    def usual(self, habit: str, name: str) -> DataFrame:
        """The plain mean of one of the `HABITS` per station, hour and day type, as the column ``name``."""
        return self.habits.selectExpr(*STATS_KEY, f"{habit}_total / case_cnt AS {name}")

    def _with_score(self, cases: DataFrame) -> DataFrame:
        usual = {
            f"usual_{name}": expr(
                f"coalesce({name}_total / (case_cnt + {PRIOR_HOURS}), 0)"
            )
            for name in self.HABITS
        }
        terms = (
            feature * weight
            for feature, weight in zip(self._features(), self.weights, strict=True)
        )
        with_habits = cases.join(self.habits, STATS_KEY, "left").withColumns(usual)
        return with_habits.select(
            *cases.columns, sum(terms, lit(self.intercept)).alias("score")
        )


class StockModel(_SeasonalRegressionModel):
    """Predicts the coming hour's mean stock, as a change from the last count.

    It weighs the usual change, the pull towards the usual stock, and how far the last count stands out from
    the rest of its hour, which also keeps a single wrong count from being carried forward.
    """

    TABLE = "next_hour_stock_model"
    LABEL = "actual_mean - prev_prk_cnt"
    HABITS = {"change": LABEL, "stock": "actual_mean", "weight": "1"}
    FEATURES = [
        "usual_change",
        "usual_stock - usual_weight * prev_prk_cnt",
        "prev_prk_cnt - prev_mean",
        "bigint(prev_prk_cnt) - prev_low",
    ]

    @classmethod
    def _estimator(cls) -> LinearRegression:
        return LinearRegression(solver="normal")

    def predict(self, cases: DataFrame) -> DataFrame:
        """Add ``predicted_mean``."""
        prediction = "greatest(prev_prk_cnt + score, 0) AS predicted_mean"
        return self._with_score(cases).selectExpr(*cases.columns, prediction)


class StockoutRiskModel(_SeasonalRegressionModel):
    """Estimates the probability that a station with bikes runs empty in the coming hour."""

    TABLE = "stockout_risk_model"
    LABEL = "actual_low <= 0"
    HABITS = {"drop": "bigint(prev_prk_cnt) - actual_low", "stockout": LABEL}
    FEATURES = [
        "ln(prev_prk_cnt)",
        "prev_low <= 0",
        "asinh(usual_drop)",
        "usual_stockout",
    ]

    @classmethod
    def _estimator(cls) -> LogisticRegression:
        return LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4)

    def predict(self, cases: DataFrame) -> DataFrame:
        """Add ``risk``; 1 for a station that is empty already."""
        prediction = "IF(prev_prk_cnt > 0, 1 / (1 + exp(-score)), 1) AS risk"
        return self._with_score(cases).selectExpr(*cases.columns, prediction)


_HAS_LABEL = "actual_mean IS NOT NULL"
_HAS_LABEL_AND_STOCK = f"{_HAS_LABEL} AND prev_prk_cnt > 0"


def evaluate_stock_model(
    workspace: Workspace, history: DataFrame, holidays: DataFrame
) -> DataFrame:
    """The last week's hourly stock beside what the weeks before predict, by the model and by plain means."""
    is_test = col("ymd") >= first_test_ymd(history)
    hours = materialize(aggregate_station_hours(history))
    cases = build_next_hour_examples(hours, holidays).filter(_HAS_LABEL)

    training_hours = with_calendar(hours, holidays).filter(~is_test)
    mean_reading = expr("sum(stock_total) / sum(reading_cnt) AS usual_mean")
    baseline = coalesce(
        "usual_mean", training_hours.select(mean_reading).scalar(), lit(0.0)
    )
    return (
        StockModel.train(workspace, cases.filter(~is_test))
        .predict(cases.filter(is_test))
        .join(training_hours.groupBy(*STATS_KEY).agg(mean_reading), STATS_KEY, "left")
        .select(
            "stt_id",
            "ymd",
            "hh",
            "actual_mean",
            baseline.alias("baseline_mean"),
            "predicted_mean",
        )
    )


def evaluate_risk_model(
    workspace: Workspace, history: DataFrame, holidays: DataFrame
) -> DataFrame:
    """The last week's stocked hours, with the risk learned from the weeks before and the outcome."""
    is_test = col("ymd") >= first_test_ymd(history)
    cases = materialize(
        build_next_hour_examples(aggregate_station_hours(history), holidays).filter(
            _HAS_LABEL_AND_STOCK
        )
    )
    return (
        StockoutRiskModel.train(workspace, cases.filter(~is_test))
        .predict(cases.filter(is_test))
        .selectExpr(
            "stt_id",
            "ymd",
            "hh",
            "prev_prk_cnt",
            f"{StockoutRiskModel.LABEL} AS ran_empty",
            "risk",
        )
    )


def train_outlook(
    workspace: Workspace, history: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Train and save the stock and the risk model on the whole lake, and give their `outlook`."""
    cases = materialize(
        build_next_hour_examples(aggregate_station_hours(history), holidays).filter(
            _HAS_LABEL
        )
    )
    StockModel.train(workspace, cases)
    StockoutRiskModel.train(workspace, cases.filter(_HAS_LABEL_AND_STOCK))
    return outlook(workspace, history, holidays)


def outlook(workspace: Workspace, history: DataFrame, holidays: DataFrame) -> DataFrame:
    """The stock and risk of running empty that the saved models expect in the hour after the lake's last.

    Only the last day is read, and all its stations are listed. Each starts from its latest count, which is
    ``stale_hours`` old. One without any count that day gets what is usual for it, or nulls if nothing is.
    """
    stock = StockModel.load(workspace)
    risk = StockoutRiskModel.load(workspace)
    today = last_days(history)
    stations = materialize(
        with_epoch_seconds(today).groupBy("stt_id").agg(F.max("at").alias("at"))
    )
    last_hour = lit(stations.agg(period_number("max(at)", HOUR_S)).first()[0]).cast(
        "bigint"
    )
    states = build_next_hour_examples(aggregate_station_hours(today), holidays).groupBy(
        "stt_id"
    )
    latest = states.agg(
        expr("max(struct(hour, prev_prk_cnt, prev_mean, prev_low)) AS state")
    )
    cases = stations.join(latest, "stt_id", "left").select("stt_id", "state.*")
    upcoming = cases.withColumns(
        {"stale_hours": last_hour + 1 - col("hour"), "hour": last_hour + 1}
    )
    return (
        risk.predict(stock.predict(with_calendar(upcoming, holidays)))
        .join(stock.usual("stock", "usual_stock"), STATS_KEY, "left")
        .join(risk.usual("stockout", "usual_risk"), STATS_KEY, "left")
        .selectExpr(
            "stt_id",
            "ymd",
            "hh",
            "prev_prk_cnt",
            "IF(prev_prk_cnt IS NULL, IF(usual_stock < 0, 0, usual_stock), predicted_mean) AS predicted_mean",
            "IF(prev_prk_cnt IS NULL, usual_risk, risk) AS risk",
            "stale_hours",
        )
    )
