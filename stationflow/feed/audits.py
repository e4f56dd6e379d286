"""Data quality checks for the raw message logs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    to_date,
)

from stationflow.feed.decode import VALUE_FIELDS, timed_messages
from stationflow.functions.times import hour_start, ymd_text
from stationflow.operators.json_fields import with_json_object
from stationflow.operators.sequences import with_previous

OFFSETS_PER_BLOCK = 100_000
HEAVY_HITTER_SHARE = 0.045

_LAG_ACCURACY = 10_000
# This sketch size bounds the error in a station's count to 0.35 percent of the day's messages.
_SENDERS_TRACKED = 1_000


def offset_gaps(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per offset gap in each log partition, with the arrival timestamps before and after it."""
    offset_dfs = (
        log.select(
            lit(name).alias("log_name"),
            "msg_partition",
            col("msg_offset").alias("at"),
            "msg_ts",
        )
        for name, log in logs.items()
    )
    offsets_with_prev = with_previous(
        reduce(DataFrame.unionByName, offset_dfs),
        ["log_name", "msg_partition"],
        ["msg_ts"],
        block=OFFSETS_PER_BLOCK,
    )
    return offsets_with_prev.filter("at > prev_at + 1").selectExpr(
        "log_name",
        "msg_partition",
        "prev_at + 1 AS first_missing",
        "at - 1 AS last_missing",
        "at - 1 - prev_at AS missing_cnt",
        "prev_msg_ts AS ts_before",
        "msg_ts AS ts_after",
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields and JSON types per arrival date, flagging the fields the decoder reads.

    A station sends the same payload until its count changes, so identical payloads are grouped and parsed once.
    """
    payload_counts = messages.groupBy(to_date("msg_ts").alias("date"), "msg_value").agg(
        count("*").alias("message_cnt"), F.min("msg_ts").alias("msg_ts")
    )
    parsed = with_json_object(
        payload_counts, "fields", col("msg_value"), "map<string, variant>"
    )
    fields = parsed.select(
        "date", "message_cnt", "msg_ts", explode("fields").alias("field_name", "value")
    )
    json_type = expr("""
        CASE left(schema_of_variant(value), 4)
            WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' ELSE 'number'
        END
        """)
    return (
        fields.groupBy("date", "field_name", json_type.alias("json_type"))
        .agg(
            F.sum("message_cnt").alias("message_cnt"),
            F.min("msg_ts").alias("first_msg_ts"),
        )
        .withColumns(
            {
                "date": ymd_text("date"),
                "declared": col("field_name").isin(*VALUE_FIELDS),
            }
        )
        .withColumnRenamed("date", "ymd")
    )


def ingest_lag(messages: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of poll-to-arrival lag per arrival hour."""
    lag_ms = expr("bigint(floor(CAST(msg_ts - crt_dttm AS DECIMAL(18, 6)) * 1000))")
    lags = timed_messages(messages).select(
        hour_start("msg_ts").alias("hour_start"), lag_ms.alias("lag_ms")
    )
    hourly_stats = lags.groupBy("hour_start").agg(
        count("*").alias("message_cnt"),
        F.max("lag_ms").alias("max_lag_ms"),
        percentile_approx("lag_ms", [0.5, 0.95, 0.99], _LAG_ACCURACY).alias("lags"),
    )
    return hourly_stats.selectExpr(
        "hour_start",
        "message_cnt",
        "max_lag_ms",
        "lags[0] AS p50_ms",
        "lags[1] AS p95_ms",
        "lags[2] AS p99_ms",
    )


def heavy_senders(messages: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Find each day's heavy-hitter stations by message volume.

    A station qualifies if its estimated fraction of the day's messages is at least ``share``. Each task
    shuffles one frequent-items sketch per day instead of one count per station.
    """
    top_senders = expr(
        f"approx_top_k(stt_id, {int(1 / share) + 1}, {_SENDERS_TRACKED})"
    )
    daily_stats = (
        timed_messages(messages)
        .filter("stt_id IS NOT NULL")
        .groupBy(to_date("msg_ts").alias("date"))
        .agg(count("*").alias("day_message_cnt"), top_senders.alias("senders"))
    )
    return (
        daily_stats.select(
            "date",
            "day_message_cnt",
            inline("senders").alias("stt_id", "message_estimate"),
        )
        .filter(col("message_estimate") >= share * col("day_message_cnt"))
        .select(
            ymd_text("date").alias("ymd"),
            "stt_id",
            "day_message_cnt",
            "message_estimate",
        )
    )
