"""Estimates true demand per slot (station, hour and day type) by correcting three biases in observed rentals.

*Unobserved rentals.* A rental and a return between the same two polls cancel out. If both are Poisson arrivals,
the change in stock follows a Skellam distribution: its mean is returns minus rentals and its variance is returns
plus rentals. These two moments give the true rate. Group arrivals bias the estimate somewhat upwards.

*Rebalancing.* Truck moves are not demand. A change that indicates a truck at a quiet station is normal at a busy
one, so each slot's changes are fitted as a mixture of riders, with a per-slot variance, and trucks, which may
move any number of bikes.

*Spillover.* Riders at an empty station either give up or walk to a neighbour. The share who walk is estimated
network-wide from the increase in a station's outflow on days when its neighbours are empty at that hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from stationflow.analytics.demand import BULK_MOVE_SIZE
from stationflow.analytics.forecasts import WALK_M
from stationflow.analytics.readings import intervals, with_calendar
from stationflow.analytics.stations import nearby_sites
from stationflow.analytics.statistics import STATS_KEY
from stationflow.functions.times import HOUR_S
from stationflow.operators.sizing import bounded_tasks
from stationflow.storage.scratch import materialize
from stationflow.storage.workspace import Workspace

MODEL_TABLE = "true_demand"

# Stock changes caused by trucks are modelled as uniform over roughly this many values.
TRUCK_SIZES = 80
MIXTURE_STEPS = 8

# E[sqrt(|Z|)] for a standard normal variable Z.
_MEAN_ROOT_OF_NORMAL = 0.822
# Terms summed over in-stock intervals without a truck move; t is the duration in hours and d the stock change.
_MOMENTS = {
    "riding_h": "t",
    "falls": "greatest(-d, 0)",
    "sum_d": "d",
    "sum_dd": "d * d",
    "sum_dt": "d * t",
    "sum_tt": "t * t",
}
_TIMES = {"empty_h": "IF(stocked, 0, t)", "stocked_h": "IF(stocked, t, 0)"}


def _build_interval_histogram(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count intervals as ``n`` by station hour, duration, stock change and ``stocked`` flag."""
    bin_exprs = [
        f"seconds / {HOUR_S} AS t",
        "double(next_lst_prk_cnt) - lst_prk_cnt AS d",
        "lst_prk_cnt > 0 AS stocked",
    ]
    histogram = (
        intervals(history)
        .groupBy("stt_id", "hour", *map(expr, bin_exprs))
        .agg(count("*").alias("n"))
    )
    return with_calendar(histogram, holidays).drop("ymd")


def _estimate_truck_probabilities(histogram: DataFrame) -> DataFrame:
    """Estimate the probability ``by_truck`` per slot, duration and large stock change by expectation maximisation.

    The variance is initialised from a fractional moment of the changes, which is robust to truck outliers.
    All iterations share one shuffle.
    """

    def weighted_sum(term: str) -> Column:
        return F.sum(expr(f"n * ({term})")).over(Window.partitionBy(*STATS_KEY))

    changes = (
        histogram.filter("stocked")
        .groupBy(*STATS_KEY, "t", "d")
        .agg(F.sum("n").alias("n"))
    )
    initial_variance = F.pow(
        weighted_sum("pow(d * d / t, 0.25)") / weighted_sum("1") / _MEAN_ROOT_OF_NORMAL,
        4,
    )
    fitted = changes.withColumns(
        {"variance": initial_variance, "drift": lit(0.0), "trucks": lit(0.05)}
    )
    interval_var = "(variance * t + 0.25)"
    rider_density = f"(1 - trucks) * exp(-pow(d - drift * t, 2) / 2 / {interval_var}) / sqrt(2 * pi() * {interval_var})"
    truck_prob = expr(
        f"IF(abs(d) < {BULK_MOVE_SIZE}, 0, trucks / (trucks + {TRUCK_SIZES} * {rider_density}))"
    )
    for _ in range(MIXTURE_STEPS):
        riding_h = weighted_sum("(1 - by_truck) * t") + 1e-9
        fitted = fitted.withColumn("by_truck", truck_prob).withColumns(
            {
                "variance": weighted_sum("(1 - by_truck) * pow(d - drift * t, 2)")
                / riding_h,
                "drift": weighted_sum("(1 - by_truck) * d") / riding_h,
                "trucks": (weighted_sum("by_truck") + 0.1) / (weighted_sum("1") + 1),
            }
        )
    return fitted.select(*STATS_KEY, "t", "d", truck_prob.alias("by_truck")).filter(
        "by_truck > 0"
    )


def _compute_hourly_moments(histogram: DataFrame) -> DataFrame:
    """Sum `_TIMES` over all intervals and `_MOMENTS` weighted by rider probability, per station hour."""
    rider_weight = "IF(stocked, 1 - coalesce(by_truck, 0), 0)"
    by_hour = histogram.join(
        _estimate_truck_probabilities(histogram), [*STATS_KEY, "t", "d"], "left"
    ).groupBy(*STATS_KEY, "hour")
    return by_hour.agg(
        *[expr(f"sum(n * {term}) AS {name}") for name, term in _TIMES.items()],
        *[
            expr(f"sum(n * {rider_weight} * {term}) AS {name}")
            for name, term in _MOMENTS.items()
        ],
    )


def _estimate_in_stock_rates(hours: DataFrame) -> DataFrame:
    """Estimate each slot's observed ``seen_rate`` and true ``rent_rate`` per in-stock hour; null if it has none."""
    sums = hours.groupBy(*STATS_KEY).agg(
        *[F.sum(name).alias(name) for name in (*_TIMES, *_MOMENTS)]
    )
    variance = "(sum_dd - 2 * drift * sum_dt + drift * drift * sum_tt) / freedom"
    return (
        sums.withColumn(
            "riding_h", expr(f"IF(riding_h * {HOUR_S} >= 0.5, riding_h, NULL)")
        )
        .selectExpr(
            "*",
            "falls / riding_h AS seen_rate",
            "sum_d / riding_h AS drift",
            "riding_h - sum_tt / riding_h AS freedom",
        )
        .withColumn(
            "rent_rate",
            expr(
                f"greatest(seen_rate, IF(freedom > 1e-9, ({variance} - drift) / 2, NULL))"
            ),
        )
        .select(*STATS_KEY, *_TIMES, "riding_h", "seen_rate", "rent_rate")
    )


def _with_pooled_rates(rates: DataFrame) -> DataFrame:
    """Impute missing rates as the station's mean rate times the network-wide seasonal factor."""
    mean_rate = expr("sum(rent_rate * riding_h) / sum(riding_h)")
    network_rate = zeroifnull(rates.select(mean_rate).scalar())
    seasonal_factor = coalesce(try_divide("hour_rate", network_rate), lit(1.0))
    pooled_rate = coalesce("station_rate", network_rate) * seasonal_factor
    return (
        rates.join(
            rates.groupBy("stt_id").agg(mean_rate.alias("station_rate")), "stt_id"
        )
        .join(
            rates.groupBy("hh", "day_type").agg(mean_rate.alias("hour_rate")),
            ["hh", "day_type"],
        )
        .withColumns(
            {
                "is_pooled": isnull("rent_rate"),
                "rent_rate": coalesce("rent_rate", pooled_rate),
            }
        )
        .fillna(0, "seen_rate")
    )


def _compute_walk_shares(sites: DataFrame, radius_m: float) -> DataFrame:
    """Return the ``share`` of spillover from each ``site`` that goes to each station at a ``near_site``."""
    pairs = materialize(nearby_sites(sites, radius_m))
    shares = (
        pairs.groupBy("site")
        .agg(expr("try_divide(1, sum(stations) - 1) AS share"))
        .dropna()
    )
    return pairs.join(shares, "site").select("site", "near_site", "share")


def _with_spillover_pressure(
    hours: DataFrame, rates: DataFrame, sites: DataFrame, walk_shares: DataFrame
) -> DataFrame:
    """Add ``pressure``: the hourly spillover a station would receive if all riders at empty neighbours walked."""
    unmet_demand = (
        hours.join(rates.select(*STATS_KEY, "rent_rate"), STATS_KEY)
        .withColumn("turned_away", expr("rent_rate * empty_h / (empty_h + stocked_h)"))
        .join(sites, "stt_id")
        .join(walk_shares.filter("site = near_site").select("site", "share"), "site")
    )
    spillover = (
        unmet_demand.filter("turned_away > 0")
        .groupBy("site", "hour")
        .agg(F.sum("turned_away").alias("turned_away"))
        .join(walk_shares, "site")
        .groupBy(col("near_site").alias("site"), "hour")
        .agg(expr("sum(turned_away * share) AS arriving"))
    )
    neighbour_pressure = expr(
        "greatest(coalesce(arriving, 0) - turned_away * share, 0)"
    )
    return unmet_demand.join(spillover, ["site", "hour"], "left").withColumn(
        "pressure", neighbour_pressure
    )


def _compute_spillover_moments(hourly_pressure: DataFrame) -> DataFrame:
    """Compute each slot's mean pressure and the terms for regressing rentals on pressure across days.

    ``spread`` is the unnormalised variance of pressure and ``move_with`` its unnormalised covariance with rentals.
    Days are weighted by ``riding_h``. Spillover adds rentals but no returns, so net outflow captures all of it,
    including unobserved rentals.
    """
    sums = hourly_pressure.groupBy(*STATS_KEY).agg(
        expr("try_divide(sum(pressure * riding_h), sum(riding_h)) AS mean_pressure"),
        expr("sum(pressure * riding_h) AS sum_p"),
        expr("sum(pressure * pressure * riding_h) AS sum_pp"),
        expr("sum(-sum_d) AS sum_r"),
        expr("sum(-sum_d * pressure) AS sum_pr"),
    )
    return sums.selectExpr(
        *STATS_KEY,
        "mean_pressure",
        "sum_pp - mean_pressure * sum_p AS spread",
        "sum_pr - mean_pressure * sum_r AS move_with",
    )


def estimate_true_demand(
    workspace: Workspace,
    history: DataFrame,
    sites: DataFrame,
    holidays: DataFrame,
    radius_m: float = WALK_M,
) -> DataFrame:
    """Estimate riders per hour for each station, hour and day type, including unobserved demand.

    ``true_demand`` is ``seen_rents + hidden_rents - walked_in + walked_out + lost_riders``. Slots that were never
    in stock are imputed from the station's other hours and from other stations, and flagged ``is_pooled``.
    The result is saved to `MODEL_TABLE`.
    """
    walk_shares = _compute_walk_shares(sites, radius_m)
    with bounded_tasks(history.sparkSession, history.count()):
        hours = materialize(
            _compute_hourly_moments(
                materialize(_build_interval_histogram(history, holidays))
            )
        )
    with bounded_tasks(hours.sparkSession, hours.count()):
        rates = materialize(
            _with_pooled_rates(materialize(_estimate_in_stock_rates(hours)))
        )
        spillover_moments = materialize(
            _compute_spillover_moments(
                _with_spillover_pressure(hours, rates, sites, walk_shares)
            )
        )
    slope = expr("IF(sum(spread) > 1e-9, sum(move_with) / sum(spread), 0)")
    walk_prob = spillover_moments.select(
        least(greatest(slope, lit(0.0)), lit(1.0))
    ).scalar()
    slot_demand = (
        rates.join(spillover_moments, STATS_KEY, "left")
        .withColumns(
            {
                "walk_share": when(isnotnull("mean_pressure"), walk_prob).otherwise(
                    0.0
                ),
                "empty_share": expr("empty_h / (empty_h + stocked_h)"),
            }
        )
        .withColumn(
            "true_demand",
            expr(
                "rent_rate - least(walk_share * coalesce(mean_pressure, 0), rent_rate)"
            ),
        )
    )
    return workspace.save(
        MODEL_TABLE,
        slot_demand.selectExpr(
            *STATS_KEY,
            "empty_h + stocked_h AS observed_hours",
            "empty_share",
            "walk_share",
            "seen_rate * (1 - empty_share) AS seen_rents",
            "(rent_rate - seen_rate) * (1 - empty_share) AS hidden_rents",
            "(rent_rate - true_demand) * (1 - empty_share) AS walked_in",
            "true_demand * empty_share * walk_share AS walked_out",
            "true_demand * empty_share * (1 - walk_share) AS lost_riders",
            "true_demand",
            "is_pooled",
        ),
    )
