"""Rental and return demand by location and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    pmod,
    try_divide,
    when,
)

from stationflow.analytics.readings import (
    COUNT_RANK,
    ROW_RANK,
    rows_with_known_stock,
    flow_readings,
    flow_totals,
    intervals,
    latest_ymd,
    readings,
    with_calendar,
)
from stationflow.analytics.stations import with_coordinates
from stationflow.feed.clock import MAX_GAP_S
from stationflow.functions.times import from_seconds, hh_text
from stationflow.operators.ranking import top_n_per_key
from stationflow.operators.sequences import with_previous
from stationflow.storage.scratch import materialize

BULK_MOVE_SIZE = 8
ANOMALY_Z_SCORE = 3
ANOMALY_MIN_BASELINE = 5

# Labels the aggregation level of each row in a rollup by day and hour.
GRAIN = "CASE WHEN ymd IS NULL THEN 'all' WHEN hh IS NULL THEN 'day' ELSE 'hour' END AS grain"


def latest_day_board(history: DataFrame) -> DataFrame:
    """Return each station's rentals, returns and last known stock for the latest day in the lake."""
    ymd = lit(latest_ymd(history)).cast("string")
    return (
        flow_readings(history.filter(col("ymd") == ymd))
        .groupBy("stt_id", ymd.alias("ymd"))
        .agg(
            count("*").alias("reading_cnt"),
            F.sum("rent_cnt").alias("rent_total"),
            F.sum("return_cnt").alias("return_total"),
            from_seconds("max(at)").alias("last_dttm"),
            F.expr(
                "max_by(lst_prk_cnt, at) FILTER (WHERE lst_prk_cnt IS NOT NULL) AS current_prk_cnt"
            ),
        )
    )


def network_rollup(history: DataFrame) -> DataFrame:
    """Compute network totals per hour, per day and overall.

    Rolling up per station first turns the exact distinct counts of stations into plain counts.
    """
    totals = [F.sum(name).alias(name) for name in ("rent_total", "return_total")]
    grouping_sets = [["stt_id", "day", "hour"], ["stt_id", "day"], ["stt_id"]]
    per_station = (
        flow_totals(history, "day", "hour")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*totals)
    )
    periods = per_station.groupBy("day", "hour").agg(
        *totals,
        count("*").alias("station_cnt"),
        F.expr("count_if(rent_total > 0) AS renting_station_cnt"),
    )
    return with_calendar(periods).selectExpr(
        GRAIN,
        "ymd",
        "hh",
        "rent_total",
        "return_total",
        "rent_total - return_total AS net_outflow",
        "station_cnt",
        "renting_station_cnt",
    )


def top_stations(history: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top ``places`` stations by rentals, with their share of the daily total."""
    daily = materialize(flow_totals(history, "day").filter("rent_total > 0"))
    network_totals = daily.groupBy("day").agg(
        F.sum("rent_total").alias("network_rents")
    )
    top_ranked = top_n_per_key(daily, ["day"], [desc("rent_total"), "stt_id"], places)
    return with_calendar(top_ranked.join(network_totals, "day", "left")).selectExpr(
        "ymd",
        "place",
        "stt_id",
        "rent_total",
        "return_total",
        "rent_total / network_rents AS rent_share",
    )


def peak_hours(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find the peak hours for mean rentals and returns per station and day type. Ties go to the earliest hour."""
    means = (
        with_calendar(flow_totals(history, "day", "hour"), holidays)
        .groupBy("stt_id", "day_type", "hh")
        .agg(avg("rent_total").alias("rents"), avg("return_total").alias("returns"))
    )
    peaks = means.groupBy("stt_id", "day_type").agg(
        F.expr("min(struct(-rents, hh, rents)) AS rent_peak"),
        F.expr("min(struct(-returns, hh, returns)) AS return_peak"),
    )
    return peaks.selectExpr(
        "stt_id",
        "day_type",
        "rent_peak.hh AS peak_rent_hh",
        "rent_peak.rents AS peak_rent_mean",
        "return_peak.hh AS peak_return_hh",
        "return_peak.returns AS peak_return_mean",
    )


def heatmap(history: DataFrame) -> DataFrame:
    """Aggregate rentals and returns by hour of day and 0.01-degree grid cell.

    Each reading uses the station's position at the time. Rows without valid coordinates are grouped into a
    null cell, so the totals stay complete.
    """
    location_totals = (
        readings(history, ROW_RANK)
        .groupBy("stt_id", "stt_lttd", "stt_lgtd", pmod("hour", 24).alias("hour"))
        .agg(F.sum("rent_cnt").alias("rents"), F.sum("return_cnt").alias("returns"))
        .withColumn("hh", hh_text("hour"))
    )
    return (
        with_coordinates(location_totals)
        .groupBy(
            F.expr("int(floor(lttd, 2) * 100) AS cell_y"),
            F.expr("int(floor(lgtd, 2) * 100) AS cell_x"),
            "hh",
        )
        .agg(
            F.sum("rents").alias("rent_total"),
            F.sum("returns").alias("return_total"),
            count_distinct("stt_id").alias("station_cnt"),
        )
    )


def week_over_week(history: DataFrame) -> DataFrame:
    """Compare each station's daily rentals with the same day a week earlier, and add a trailing 7-day total."""
    by_day = Window.partitionBy("stt_id").orderBy("day")
    week_ago_total = F.sum("rent_total").over(by_day.rangeBetween(-7, -7))
    trailing_window = by_day.rangeBetween(-6, 0)
    return with_calendar(flow_totals(history, "day")).select(
        "stt_id",
        "ymd",
        "rent_total",
        week_ago_total.alias("week_ago_total"),
        try_divide("rent_total", week_ago_total).alias("week_ratio"),
        F.sum("rent_total").over(trailing_window).alias("trailing_total"),
        count("*").over(trailing_window).alias("trailing_day_cnt"),
    )


def opening_stock(history: DataFrame) -> DataFrame:
    """Compute the bikes and free racks each station needed at the start of each day to avoid rebalancing."""
    running_window = (
        Window.partitionBy("stt_id", "day")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily = (
        flow_readings(history)
        .selectExpr("stt_id", "day", "at", "bigint(rent_cnt) - return_cnt AS outflow")
        .withColumn("balance", F.sum("outflow").over(running_window))
        .groupBy("stt_id", "day")
        .agg(
            F.expr("max(struct(balance, -at AS earliness)) AS peak"),
            F.min("balance").alias("trough"),
            F.sum("outflow").alias("net_outflow"),
        )
    )
    return with_calendar(daily).select(
        "stt_id",
        "ymd",
        F.expr("greatest(peak.balance, 0) AS bikes_needed"),
        F.expr("greatest(-trough, 0) AS racks_needed"),
        "net_outflow",
        from_seconds("IF(peak.balance > 0, -peak.earliness, NULL)").alias("peak_dttm"),
    )


def bulk_moves(history: DataFrame, bulk_size: int = BULK_MOVE_SIZE) -> DataFrame:
    """Split each station's daily flow into rider activity and likely truck moves.

    A change of at least ``bulk_size`` between two polls is classified as a truck move.
    """
    rentals = col("rent_cnt")
    returns = col("return_cnt")
    is_bulk_pickup = rentals >= bulk_size
    is_bulk_dropoff = returns >= bulk_size
    measures = {
        "rider_rents": F.sum(when(is_bulk_pickup, 0).otherwise(rentals)),
        "rider_returns": F.sum(when(is_bulk_dropoff, 0).otherwise(returns)),
        "bulk_out": F.sum(when(is_bulk_pickup, rentals).otherwise(0)),
        "bulk_in": F.sum(when(is_bulk_dropoff, returns).otherwise(0)),
        "bulk_move_cnt": count_if(is_bulk_pickup | is_bulk_dropoff),
    }
    station_days = flow_readings(history).groupBy("stt_id", "day")
    daily = station_days.agg(*[expr.alias(name) for name, expr in measures.items()])
    return with_calendar(daily).select("stt_id", "ymd", *measures)


def anomalies(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find outliers in hourly station rentals, relative to the same hour on earlier days of the same type.

    An outlier is more than `ANOMALY_Z_SCORE` standard deviations from the baseline mean. The comparison is
    rearranged to use integer arithmetic, so rounding cannot affect results at the threshold.
    """
    slot_window = Window.partitionBy("stt_id", "hh", "day_type").orderBy("hour")
    baseline_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    rentals = col("rent_total").cast("decimal(18,0)")
    baselines = with_calendar(
        flow_totals(history, "day", "hour"), holidays
    ).withColumns(
        {
            "n": count("*").over(baseline_window),
            "total": F.sum("rent_total").over(baseline_window).cast("decimal(19,0)"),
            "squares": F.sum(rentals * rentals).over(baseline_window),
        }
    )
    return (
        baselines.filter(col("n") >= ANOMALY_MIN_BASELINE)
        .selectExpr(
            "*",
            "n * rent_total - total AS excess",
            "n * squares - total * total AS scatter",
        )
        .filter(
            f"scatter > 0 AND excess * excess * (n - 1) > {ANOMALY_Z_SCORE**2} * n * scatter"
        )
        .withColumn("baseline_sd", F.expr("sqrt(double(scatter) / (n * (n - 1)))"))
        .selectExpr(
            "stt_id",
            "ymd",
            "hh",
            "day_type",
            "rent_total",
            "n AS baseline_cnt",
            "double(total) / n AS baseline_mean",
            "baseline_sd",
            "double(excess) / n / baseline_sd AS z_score",
        )
    )


def lost_demand(history: DataFrame) -> DataFrame:
    """Estimate rentals lost to stockouts per station and hour of day, using the in-stock rental rate."""
    hourly = (
        intervals(history)
        .groupBy("stt_id", hh_text("hour").alias("hh"))
        .agg(
            F.expr("sum(IF(lst_prk_cnt <= 0, seconds, 0)) AS empty_s"),
            F.expr("sum(IF(lst_prk_cnt > 0, seconds, 0)) AS stocked_s"),
            F.expr("sum(IF(lst_prk_cnt > 0, next_rent_cnt, 0)) AS stocked_rents"),
        )
    )
    lost_rentals = F.expr("try_divide(double(stocked_rents) * empty_s, stocked_s)")
    return hourly.filter("empty_s > 0").withColumn("lost_rents", lost_rentals)


def inconsistent_flows(history: DataFrame) -> DataFrame:
    """Find readings whose stored rentals or returns do not match the stock change since the previous reading."""
    lagged = with_previous(
        rows_with_known_stock(history),
        ["stt_id"],
        COUNT_RANK,
        within=MAX_GAP_S,
        has_copies=True,
    )
    with_expected = lagged.filter("prev_at IS NOT NULL").select(
        "stt_id",
        from_seconds("at").alias("crt_dttm"),
        col("prev_lst_prk_cnt").alias("prev_prk_cnt"),
        "lst_prk_cnt",
        "rent_cnt",
        "return_cnt",
        F.expr(
            "greatest(bigint(prev_lst_prk_cnt) - lst_prk_cnt, 0) AS expected_rent_cnt"
        ),
        F.expr(
            "greatest(bigint(lst_prk_cnt) - prev_lst_prk_cnt, 0) AS expected_return_cnt"
        ),
    )
    return with_expected.filter(
        "rent_cnt != expected_rent_cnt OR return_cnt != expected_return_cnt"
    )
