"""Forecast availability for rider requests from the stored means, and evaluate forecast accuracy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    to_date,
    try_divide,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from stationflow.analytics.readings import stock_readings, with_calendar
from stationflow.analytics.statistics import STATS_KEY, mean_parked, weekday_means
from stationflow.functions.calendar import DAY_OFF, WEEKDAY, day_type
from stationflow.functions.geo import is_position, point
from stationflow.functions.times import hh_text
from stationflow.operators.graphs import propagate_weighted_means
from stationflow.operators.ranking import top_n_per_key
from stationflow.operators.sizing import repartition_for_row_count
from stationflow.operators.spatial import join_within
from stationflow.storage.scratch import materialize

WALK_M = 500
SEARCH_M = 1_000


def _with_target_slot(requests: DataFrame, holidays: DataFrame) -> DataFrame:
    target_day_type = when(
        isnotnull("target_dttm"), day_type(to_date("target_dttm"), holidays)
    )
    return requests.withColumns(
        {"hh": hh_text("hour(target_dttm)"), "day_type": target_day_type}
    )


def _located_requests(requests: DataFrame, holidays: DataFrame) -> DataFrame:
    valid_requests = requests.filter(
        isnotnull("target_dttm") & is_position("req_lttd", "req_lgtd")
    )
    return _with_target_slot(valid_requests, holidays).select(
        "request_id",
        "hh",
        "day_type",
        point("req_lttd", "req_lgtd").alias("asked_point"),
    )


def _expected_counts(statistics: DataFrame) -> DataFrame:
    return statistics.filter("total_data_cnt > 0").select(
        *STATS_KEY, mean_parked().alias("expected_prk_cnt")
    )


def _lookup_forecasts(
    requests: DataFrame, statistics: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Look up ``expected_prk_cnt`` and its ``sample_cnt`` for each request.

    Requests feed directly into the join, so adaptive query execution can split partitions skewed by popular
    stations. The statistics are never broadcast: they grow with the network and are dozens of times larger
    in memory than on disk.
    """
    return requests.join(statistics.hint("merge"), join_keys, "left").select(
        *requests.columns,
        zeroifnull("total_data_cnt").alias("sample_cnt"),
        mean_parked().alias("expected_prk_cnt"),
    )


def station_forecast(
    requests: DataFrame, statistics: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Forecast the stock at each request's station for the target hour and day type."""
    return _lookup_forecasts(
        _with_target_slot(requests, holidays), statistics, STATS_KEY
    )


def weekday_forecast(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Forecast the stock at each request's station for the target hour and day of week.

    This distinguishes Friday evenings from Monday evenings, but uses fewer days per estimate than `station_forecast`.
    """
    slot_cols = {
        "day_of_week": weekday("target_dttm"),
        "hh": hh_text("hour(target_dttm)"),
    }
    return _lookup_forecasts(
        requests.withColumns(slot_cols),
        materialize(weekday_means(history)),
        ["stt_id", *slot_cols],
    )


def area_forecast(
    requests: DataFrame,
    sites: DataFrame,
    statistics: DataFrame,
    holidays: DataFrame,
    radius_m: float = WALK_M,
) -> DataFrame:
    """Forecast the total stock across all stations within ``radius_m`` of each request's location.

    Each site's 48 forecasts are collected into a map before the distance join, so the joined pairs can be
    aggregated in the partition that produces them.
    """
    slot_key = concat("hh", "day_type")
    per_site = (
        sites.join(_expected_counts(statistics), "stt_id")
        .groupBy("site", slot_key.alias("slot"))
        .agg(
            expr(
                "struct(count(*) AS stations, sum(expected_prk_cnt) AS bikes) AS forecast"
            )
        )
        .groupBy("site")
        .agg(
            expr("map_from_entries(collect_list(struct(slot, forecast))) AS forecasts")
        )
    )
    candidates = (
        sites.groupBy("site")
        .agg(count("*").alias("stations"))
        .join(per_site, "site", "left")
    )
    pairs = join_within(
        _located_requests(requests, holidays),
        "asked_point",
        candidates,
        "site",
        radius_m,
        how="left",
    )
    return (
        pairs.withColumn("forecast", try_element_at("forecasts", slot_key))
        .groupBy("request_id")
        .agg(
            expr("coalesce(sum(stations), 0) AS station_cnt"),
            expr("coalesce(sum(forecast.stations), 0) AS forecast_cnt"),
            expr("sum(forecast.bikes) AS expected_prk_cnt"),
        )
    )


def nearest_stocked(
    requests: DataFrame,
    sites: DataFrame,
    statistics: DataFrame,
    holidays: DataFrame,
    radius_m: float = SEARCH_M,
    places: int = 3,
) -> DataFrame:
    """Find the nearest stations expected to have at least one bike at each request's target time."""
    slot_cols = ["hh", "day_type"]
    stocked = sites.join(
        _expected_counts(statistics).filter("expected_prk_cnt >= 1"), "stt_id"
    )
    # Stations at the same site tie on distance, so only the first ``places`` by id can ever be recommended.
    candidates = top_n_per_key(stocked, ["site", *slot_cols], ["stt_id"], places).drop(
        "place"
    )
    pairs = join_within(
        _located_requests(requests, holidays),
        "asked_point",
        candidates,
        "site",
        radius_m,
        on=slot_cols,
    )
    nearest = top_n_per_key(pairs, ["request_id"], ["distance_m", "stt_id"], places)
    return nearest.select(
        "request_id", "place", "stt_id", "distance_m", "expected_prk_cnt"
    )


def fill_from_neighbours(
    sites: DataFrame, statistics: DataFrame, radius_m: float = WALK_M
) -> DataFrame:
    """Return a forecast for every station, hour and day type, imputing missing values from nearby stations.

    Stored means have ``fill_round`` 0. Each round propagates values one hop of up to ``radius_m``, filling
    missing values with the mean of the neighbours that have one. Stations at the same site share their
    neighbours, so their missing values for a time slot form a single graph node.
    """
    slots = materialize(
        sites.withColumn("hh", explode(lit([f"{hour:02d}" for hour in range(24)])))
        .withColumn("day_type", explode(lit([WEEKDAY, DAY_OFF])))
        .join(_expected_counts(statistics), STATS_KEY, "left")
    )
    node = struct("site", "hh", "day_type").alias("node")
    weight = count("*").alias("weight")
    missing = (
        slots.filter("expected_prk_cnt IS NULL")
        .groupBy("site", "hh", "day_type")
        .agg(weight)
    )
    observed = slots.filter("expected_prk_cnt IS NOT NULL")
    seeds = observed.groupBy(node).agg(avg("expected_prk_cnt").alias("value"), weight)

    all_sites = sites.select(col("site").alias("near_site")).distinct()
    nearby = join_within(
        missing.select("site").distinct(), "site", all_sites, "near_site", radius_m
    )
    from_node = struct(col("near_site").alias("site"), "hh", "day_type").alias(
        "from_node"
    )
    filled = propagate_weighted_means(
        seeds,
        materialize(missing.join(nearby, "site").select(from_node, node, "weight")),
    )
    return (
        slots.join(
            filled.select("node.*", "value", "wave"), ["site", "hh", "day_type"], "left"
        )
        .withColumn("fill_round", expr("IF(expected_prk_cnt IS NULL, wave, 0)"))
        .select(
            *STATS_KEY,
            coalesce("expected_prk_cnt", "value").alias("expected_prk_cnt"),
            "fill_round",
        )
    )


def backtest(
    history: DataFrame, prior_stats: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute daily forecast error, predicting each day from the means of ``prior_stats`` and all earlier days.

    A station's readings with the same stock within an hour have the same error, so they are scored together.
    The join with ``prior_stats`` reuses the shuffle by `STATS_KEY`, so no task has to hold the whole table.
    """
    by_stock = stock_readings(history).groupBy("stt_id", "day", "hour", "lst_prk_cnt")
    histogram = by_stock.agg(count("*").alias("n"))
    train_window = (
        Window.partitionBy(*STATS_KEY)
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    train_sum = zeroifnull("sum_prk_cnt") + zeroifnull(
        expr("sum(lst_prk_cnt * n)").over(train_window)
    )
    train_cnt = zeroifnull("total_data_cnt") + zeroifnull(F.sum("n").over(train_window))
    scored_cnt = "sum(IF(error IS NULL, 0, n))"
    return (
        repartition_for_row_count(
            with_calendar(histogram, holidays), STATS_KEY, history.count()
        )
        .join(prior_stats.hint("merge"), STATS_KEY, "left")
        .withColumn("error", try_divide(train_sum, train_cnt) - col("lst_prk_cnt"))
        .groupBy("ymd", "day_type")
        .agg(
            expr("sum(n) AS reading_cnt"),
            expr(f"{scored_cnt} AS scored_cnt"),
            expr(f"try_divide(sum(abs(error) * n), {scored_cnt}) AS mae"),
            expr(f"sqrt(try_divide(sum(error * error * n), {scored_cnt})) AS rmse"),
            expr(f"try_divide(sum(error * n), {scored_cnt}) AS bias"),
        )
    )
