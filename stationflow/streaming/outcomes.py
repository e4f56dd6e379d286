"""Joins the forecast request stream with the station feed to compare forecast and actual bike counts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from stationflow import schemas
from stationflow.analytics.forecasts import station_forecast
from stationflow.analytics.readings import rows_with_known_stock
from stationflow.feed.clock import MAX_GAP_S
from stationflow.functions.times import (
    HOUR_S,
    from_seconds,
    hh_text,
    period_number,
    to_exact_seconds,
    ymd_text,
)
from stationflow.operators.sequences import with_previous
from stationflow.sources.tables import empty_dataframe
from stationflow.storage.scratch import cache_scope
from stationflow.storage.workspace import Workspace
from stationflow.streaming.intake import OrderedJob
from stationflow.streaming.rent_return import LakeSink, RentReturnStream
from stationflow.streaming.runner import build_foreach_batch_writer

_BUCKET_S = 300
_MATCH_DEADLINE_EXPR = f"target_dttm + INTERVAL {MAX_GAP_S} SECONDS"
_REQUEST_SCHEMA = "request_id bigint, stt_id string, target_dttm timestamp_ntz, expected_prk_cnt double"
_REQUEST_COLUMNS = schemas.columns(_REQUEST_SCHEMA)


def match_outcomes(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each request to its station's first reading at or after the target time and add the forecast error.

    This is a forward as-of join with a tolerance of `MAX_GAP_S`. Each reading covers the target times since the
    previous reading. These intervals do not overlap, so a request matches at most one reading, even if a station
    reports every second. The readings are never broadcast, regardless of their estimated size.
    """
    lagged = with_previous(
        readings.select("stt_id", "at", "lst_prk_cnt"), ["stt_id"], within=MAX_GAP_S
    )
    buckets = sequence(
        period_number("answers_from", _BUCKET_S), period_number("at", _BUCKET_S)
    )
    bucketed_readings = lagged.withColumn(
        "answers_from", expr(f"coalesce(prev_at + 1, at - {MAX_GAP_S})")
    ).select(
        col("stt_id").alias("answering_id"),
        explode(buckets).alias("bucket"),
        "answers_from",
        "at",
        from_seconds("at").alias("observed_dttm"),
        col("lst_prk_cnt").alias("actual_prk_cnt"),
    )
    timed_requests = requests.withColumn(
        "target_at", ceil(to_exact_seconds("target_dttm")).cast("bigint")
    )
    join_conditions = [
        expr("stt_id = answering_id"),
        period_number("target_at", _BUCKET_S) == col("bucket"),
        expr(
            f"target_at BETWEEN answers_from AND at AND observed_dttm <= {_MATCH_DEADLINE_EXPR}"
        ),
    ]
    return timed_requests.join(
        bucketed_readings.hint("merge"), join_conditions, "left"
    ).selectExpr(
        *requests.columns,
        "observed_dttm",
        "actual_prk_cnt",
        "abs(expected_prk_cnt - actual_prk_cnt) AS abs_error",
    )


class _DeferredRequestStore:
    """Stores requests for future hours, partitioned by hour. Each is written once and read when its hour is due."""

    def __init__(self, workspace: Workspace):
        self._spark = workspace.spark
        self._folder = workspace.root / "forecast_agenda"

    def add(self, requests: DataFrame, step: int) -> None:
        """Write requests partitioned by ``due_hour`` and ``step``. A retried step overwrites its own partitions."""
        output_df = requests.withColumn("step", lit(step)).hint("rebalance", "due_hour")
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("due_hour", "step").parquet(self._folder.path)

    def read(self, after_hour: float, until_hour: float, before_step: int) -> DataFrame:
        """Read requests from earlier steps, scanning only the partitions in ``(after_hour, until_hour]``."""
        names = self._folder.names("due_hour=")
        paths = [
            (self._folder / name).path
            for name in names
            if after_hour < int(name.split("=")[1]) <= until_hour
        ]
        if not paths:
            return empty_dataframe(self._spark, _REQUEST_SCHEMA)
        reader = self._spark.read.schema(
            f"{_REQUEST_SCHEMA}, due_hour bigint, step bigint"
        )
        stored_requests = reader.option("basePath", self._folder.path).parquet(*paths)
        return stored_requests.filter(col("step") < before_step).select(
            *_REQUEST_COLUMNS
        )


class ForecastOutcomes(OrderedJob):
    """Writes the rent and return stream to the lake and matches forecast requests against it.

    A request for a future hour is deferred until the watermark reaches that hour. It then stays pending until it
    is matched or the watermark passes its deadline. Requests for past times are matched from the lake. As a result,
    either stream can arrive first, and the cost of a batch does not grow with the number of deferred requests.
    """

    NAME = "forecast_outcomes"
    SCHEMA = (
        "request_id bigint, stt_id string, target_dttm timestamp_ntz, observed_dttm timestamp_ntz, "
        "actual_prk_cnt int, expected_prk_cnt double, abs_error double"
    )

    def __init__(
        self,
        workspace: Workspace,
        statistics: DataFrame,
        holidays: DataFrame,
        broker_limit: int | None = None,
    ):
        super().__init__(workspace, broker_limit)
        self.statistics = statistics
        self.holidays = holidays
        self.feed = RentReturnStream(workspace, [LakeSink(workspace)])
        self.table = workspace.batch_table(self.NAME, self.SCHEMA)
        self._agenda = _DeferredRequestStore(workspace)

    def writer(self, messages: DataFrame, requests: DataFrame) -> DataStreamWriter:
        """Build one writer over the union of both streams, so they share a checkpoint and batch IDs."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            feed_df = batch_df.filter("request_id IS NULL").select(*messages.columns)
            self.process(
                feed_df,
                batch_id,
                batch_df.filter("request_id IS NOT NULL").select(*requests.columns),
            )

        combined_stream = messages.unionByName(requests, allowMissingColumns=True)
        return build_foreach_batch_writer(
            combined_stream, self.workspace, self.NAME, process_batch
        )

    def steps_done(self) -> int:
        return self.table.batch_cnt()

    def apply(
        self,
        messages: DataFrame,
        step: int,
        is_last: bool,
        requests: DataFrame | None = None,
    ) -> None:
        if self.table.includes_batch(step):
            return
        self.feed.apply(messages, step, is_last)
        watermark_s = self.feed.clock().last_at
        watermark = from_seconds(watermark_s)

        with cache_scope() as cache:
            pending = self._agenda.read(
                self._hour_before(step), _clock_hour(watermark_s), step
            )
            pending = pending.unionByName(
                self.table.pending_before(step).select(*_REQUEST_COLUMNS)
            )
            if requests is not None:
                new_requests = cache(self._with_forecast(requests))
                is_deferred = col("due_hour") > _clock_hour(watermark_s)
                self._agenda.add(new_requests.filter(is_deferred), step)
                pending = pending.unionByName(
                    new_requests.filter(~is_deferred).drop("due_hour")
                )
            readings = self._readings_for(
                cache(pending).filter(col("target_dttm") <= watermark)
            )
            is_final = isnotnull("observed_dttm") | (
                expr(_MATCH_DEADLINE_EXPR) < watermark
            )
            self.table.write(
                step, match_outcomes(pending, readings), is_final, last_at=watermark_s
            )

    def read(self) -> DataFrame:
        """Return all requests so far, including deferred ones, with their outcomes where known."""
        step = self.steps_done()
        deferred = self._agenda.read(self._hour_before(step), math.inf, step)
        return self.table.read().unionByName(deferred, allowMissingColumns=True)

    def _hour_before(self, step: int) -> float:
        return _clock_hour(self.table.notes_before(step).get("last_at"))

    def _with_forecast(self, requests: DataFrame) -> DataFrame:
        valid_requests = requests.dropna(subset=["stt_id", "target_dttm"])
        due_hour = (
            floor(to_exact_seconds("target_dttm") / HOUR_S)
            .cast("bigint")
            .alias("due_hour")
        )
        return station_forecast(valid_requests, self.statistics, self.holidays).select(
            *_REQUEST_COLUMNS, due_hour
        )

    def _readings_for(self, due_requests: DataFrame) -> DataFrame:
        """Load readings from the lake, limited to the hours that can match ``due_requests``."""
        bounds = due_requests.selectExpr(
            f"explode(array(target_dttm, {_MATCH_DEADLINE_EXPR})) AS end_dttm"
        )
        hours = (
            bounds.select(ymd_text("end_dttm"), hh_text("hour(end_dttm)"))
            .distinct()
            .collect()
        )
        lake_df = self.workspace.lake().read({ymd for ymd, _ in hours})
        return rows_with_known_stock(
            lake_df.filter(concat("ymd", "hh").isin([ymd + hh for ymd, hh in hours]))
        )


def _clock_hour(watermark_s: int | None) -> float:
    """Convert a watermark from seconds to whole hours, or return ``-inf`` if it is not set yet."""
    return -math.inf if watermark_s is None else watermark_s // HOUR_S
