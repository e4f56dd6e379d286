"""Approximate active station counts from hourly sketches that can be merged over any longer period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from stationflow.analytics.demand import GRAIN

# 2^14 registers estimate a distinct count with a standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def active_station_sketches(history: DataFrame) -> DataFrame:
    """Return the hourly count of rows with rentals and a HyperLogLog sketch of their station ids.

    Ids are hashed because the sketch ignores empty strings. Rows are pre-aggregated per station because Spark
    falls back to sort-based aggregation for sketches once a task sees more than a few days of hourly groups.
    """
    station_counts = (
        history.filter("rent_cnt > 0")
        .groupBy("ymd", "hh", "stt_id")
        .agg(count("*").alias("row_cnt"))
    )
    return station_counts.groupBy("ymd", "hh").agg(
        F.sum("row_cnt").alias("row_cnt"),
        hll_sketch_agg(xxhash64("stt_id"), _SKETCH_PRECISION).alias("stations"),
    )


def active_stations(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate the number of stations with rentals per hour, per day and overall."""
    periods = sketches.rollup("ymd", "hh").agg(
        F.sum("row_cnt").alias("row_cnt"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("station_estimate"),
    )
    return periods.selectExpr(GRAIN, "*")
