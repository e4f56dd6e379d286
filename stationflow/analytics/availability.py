"""Bike availability per station over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    to_date,
    when,
)

from stationflow.analytics.readings import (
    rows_with_known_stock,
    latest_ymd,
    stock_readings,
)
from stationflow.analytics.statistics import STATS_KEY
from stationflow.feed.clock import MAX_GAP_S
from stationflow.functions.calendar import day_type
from stationflow.functions.times import HOUR_S, from_seconds
from stationflow.operators.ranking import quantile, with_ranks
from stationflow.operators.sequences import runs, with_next

GRID_STEP_S = 300
STUCK_MIN_READINGS = 10
STUCK_MIN_S = 6 * HOUR_S
TREND_MIN_DAYS = 3
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_ROUNDING_NOISE = 1e-9


def stockout_episodes(history: DataFrame) -> DataFrame:
    """Return each continuous period in which a station had no bikes, with the refill time if observed."""
    flagged = rows_with_known_stock(history).withColumn(
        "stocked", col("lst_prk_cnt") > 0
    )
    episodes = runs(
        flagged,
        ["stt_id"],
        ["stocked"],
        max_step=MAX_GAP_S,
        keep="NOT stocked",
        has_copies=True,
    )
    refill_at = expr(f"IF(next_at - last_at <= {MAX_GAP_S}, next_at, NULL)")
    return episodes.withColumn("refill_at", refill_at).select(
        "stt_id",
        from_seconds("first_at").alias("start_dttm"),
        from_seconds("last_at").alias("last_empty_dttm"),
        from_seconds("refill_at").alias("refill_dttm"),
        expr("row_cnt AS reading_cnt"),
        expr("coalesce(refill_at, last_at) - first_at AS duration_s"),
    )


def stuck_counters(history: DataFrame) -> DataFrame:
    """Find positive stock counts that stay constant for hours, suggesting a stuck counter or unusable bikes."""
    is_stuck = f"lst_prk_cnt > 0 AND row_cnt >= {STUCK_MIN_READINGS} AND last_at - first_at >= {STUCK_MIN_S}"
    return runs(
        rows_with_known_stock(history),
        ["stt_id"],
        ["lst_prk_cnt"],
        keep=is_stuck,
        has_copies=True,
    ).select(
        "stt_id",
        from_seconds("first_at").alias("start_dttm"),
        from_seconds("last_at").alias("end_dttm"),
        expr("lst_prk_cnt AS prk_cnt"),
        expr("row_cnt AS reading_cnt"),
        expr("next_at IS NULL AS ongoing"),
    )


def _counts_with_next_time(history: DataFrame) -> DataFrame:
    """Return each stock reading with the next reading's time, ``next_at``, which is null across an outage."""
    return with_next(
        rows_with_known_stock(history),
        ["stt_id"],
        ["lst_prk_cnt"],
        within=MAX_GAP_S,
        has_copies=True,
    )


def time_weighted(history: DataFrame) -> DataFrame:
    """Compute hourly mean stock and stockout duration, time-weighted to avoid bias from polling frequency."""
    spanned_hours = expr(f"sequence(at - pmod(at, {HOUR_S}), next_at - 1, {HOUR_S})")
    return (
        _counts_with_next_time(history)
        .filter("next_at IS NOT NULL")
        .withColumn("hour_at", explode(spanned_hours))
        .withColumn(
            "seconds",
            expr(f"least(next_at, hour_at + {HOUR_S}) - greatest(at, hour_at)"),
        )
        .groupBy("stt_id", "hour_at")
        .agg(
            expr("sum(seconds) AS covered_s"),
            expr("sum(IF(lst_prk_cnt <= 0, seconds, 0)) AS empty_s"),
            expr("sum(lst_prk_cnt * seconds) / sum(seconds) AS mean_prk_cnt"),
        )
        .select(
            "stt_id",
            from_seconds("hour_at").alias("hour_start"),
            "covered_s",
            "empty_s",
            "mean_prk_cnt",
        )
    )


def resample(history: DataFrame, step_s: int = GRID_STEP_S) -> DataFrame:
    """Forward-fill station stock onto a regular time grid, with each value's age. Outages produce no rows."""
    first_grid_time = expr(f"at + pmod(-at, {step_s})")
    offsets = lit(list(range(0, MAX_GAP_S + 1, step_s)))
    return (
        _counts_with_next_time(history)
        .withColumn("step", explode(offsets))
        .withColumn("grid_at", first_grid_time + col("step"))
        .filter(f"grid_at <= coalesce(next_at - 1, at + {MAX_GAP_S})")
        .select(
            "stt_id",
            from_seconds("grid_at").alias("grid_dttm"),
            expr("lst_prk_cnt AS prk_cnt"),
            expr("grid_at - at AS age_s"),
        )
    )


def quantiles(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute the p10, p50 and p90 stock per station, hour and day type.

    As in the statistics, every row is counted, including duplicates. A station has only a few dozen distinct
    stock values, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram = (
        history.filter("lst_prk_cnt IS NOT NULL")
        .withColumn("day_type", day_type(to_date("crt_dttm"), holidays))
        .groupBy(*STATS_KEY, "lst_prk_cnt")
        .agg(count("*").alias("times_seen"))
    )
    quantile_cols = [
        quantile("lst_prk_cnt", probability).alias(name)
        for name, probability in QUANTILES.items()
    ]
    ranked = with_ranks(histogram, STATS_KEY, "lst_prk_cnt", "times_seen")
    return ranked.groupBy(*STATS_KEY).agg(
        F.sum("times_seen").alias("sample_cnt"), *quantile_cols
    )


def stock_trend(history: DataFrame) -> DataFrame:
    """Fit a least-squares line to each station's daily mean stock, excluding the incomplete latest day."""
    complete_days = history.filter(col("ymd") < lit(latest_ymd(history)))
    trends = (
        stock_readings(complete_days)
        .groupBy("stt_id", "day")
        .agg(avg("lst_prk_cnt").alias("stock"))
        .withColumn("age", col("day") - F.min("day").over(Window.partitionBy("stt_id")))
        .groupBy("stt_id")
        .agg(
            count("*").alias("day_cnt"),
            regr_slope("stock", "age").alias("slope_per_day"),
            regr_intercept("stock", "age").alias("start_level"),
            F.max("age").alias("last_age"),
        )
        .filter(col("day_cnt") >= TREND_MIN_DAYS)
        .withColumn(
            "level_in_week", expr("start_level + slope_per_day * (last_age + 7)")
        )
    )
    measures = [
        when(F.abs(name) < _ROUNDING_NOISE, 0.0).otherwise(col(name)).alias(name)
        for name in ("slope_per_day", "start_level", "level_in_week")
    ]
    return trends.select("stt_id", "day_cnt", *measures)
