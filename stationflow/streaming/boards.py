"""Streaming jobs that maintain one up-to-date row per key.

The output table is the only state. Each micro-batch is merged into it and published as a new version
tagged with the batch ID, which makes reprocessing a batch idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, try_divide, when

from stationflow import schemas
from stationflow.analytics.workforce import job_counts_per_skill
from stationflow.feed.decode import ARRIVAL_ORDER, persons, timed_messages, with_value
from stationflow.operators.csv_records import parse_csv_records
from stationflow.storage.scratch import cached
from stationflow.storage.workspace import Workspace
from stationflow.streaming.runner import MicroBatchJob


class StationBoard(MicroBatchJob):
    """Upserts the latest bike count per station. Corrections overwrite it; older polls and null counts do not."""

    NAME = "station_board"
    SCHEMA = (
        "stt_id string, last_seen_dttm timestamp_ntz, counted_dttm timestamp_ntz, tot_prk_cnt int, "
        "tot_rack_cnt int, stt_nm string, msg_ts timestamp_ntz, msg_partition int, msg_offset bigint"
    )

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, workspace.table(self.NAME, self.SCHEMA))

    def process(self, messages: DataFrame, batch_id: int) -> None:
        poll_time = col("crt_dttm")
        reports = with_value(
            timed_messages(messages).filter("stt_id IS NOT NULL")
        ).withColumns({"last_seen_dttm": poll_time, "counted_dttm": poll_time})
        reading_struct = struct(
            "counted_dttm", *ARRIVAL_ORDER, "tot_prk_cnt", "tot_rack_cnt", "stt_nm"
        )

        def upsert_reports(current_df: DataFrame) -> DataFrame:
            return (
                current_df.unionByName(reports.select(*current_df.columns))
                .groupBy("stt_id")
                .agg(
                    F.max("last_seen_dttm").alias("last_seen_dttm"),
                    F.max(when(isnotnull("tot_prk_cnt"), reading_struct)).alias(
                        "newest"
                    ),
                )
                .select("stt_id", "last_seen_dttm", "newest.*")
            )

        self.table.apply_batch(batch_id, upsert_reports)

    def read(self) -> DataFrame:
        return self.table.read().drop(*ARRIVAL_ORDER)


class Demographics(MicroBatchJob):
    """Maintains running member profile counts and age statistics by country and city."""

    NAME = "person_demographics"
    SCHEMA = (
        "country string, city string, message_cnt bigint, age_cnt bigint, age_total bigint, "
        "mean_age double, min_age int, max_age int"
    )

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, workspace.table(self.NAME, self.SCHEMA))

    def process(self, messages: DataFrame, batch_id: int) -> None:
        increments = persons(messages).selectExpr(
            "country",
            "city",
            "1 AS message_cnt",
            "int(age IS NOT NULL) AS age_cnt",
            "age AS age_total",
            "age AS min_age",
            "age AS max_age",
        )

        def merge_increments(totals: DataFrame) -> DataFrame:
            by_location = (
                totals.drop("mean_age")
                .unionByName(increments)
                .groupBy("country", "city")
            )
            return by_location.agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("message_cnt", "age_cnt", "age_total")
                ],
                F.min("min_age").alias("min_age"),
                F.max("max_age").alias("max_age"),
            ).withColumn("mean_age", try_divide("age_total", "age_cnt"))

        self.table.apply_batch(batch_id, merge_increments)

    def read(self) -> DataFrame:
        return self.table.read().drop("age_total")


class SkillCounts(MicroBatchJob):
    """Counts job postings per skill, seeded from an export and incremented by each uploaded file.

    The input stream has ``file_id`` and ``file_text`` columns. Records that are malformed or have no job ID
    are written to the `rejected` table.
    """

    NAME = "skill_counts"
    SCHEMA = "skill_name string, job_count bigint, uploaded_count bigint"

    def __init__(self, workspace: Workspace, job_skills: DataFrame, skills: DataFrame):
        super().__init__(workspace, workspace.table(self.NAME, self.SCHEMA))
        self.skills = skills
        self.rejected = workspace.batch_table(
            "skill_upload_rejects", "file_id bigint, record string"
        )
        self.table.create(
            job_counts_per_skill(job_skills, skills).withColumn(
                "uploaded_count", lit(0)
            )
        )

    def process(self, files: DataFrame, batch_id: int) -> None:
        is_rejected = expr("malformed OR job_id IS NULL")
        with cached(parse_csv_records(files, schemas.JOB_SKILLS)) as records:
            self.rejected.write(batch_id, records.filter(is_rejected))
            self.table.apply_batch(
                batch_id, lambda counts: self._add(records.filter(~is_rejected), counts)
            )

    def _add(self, job_skills: DataFrame, counts: DataFrame) -> DataFrame:
        increments = job_counts_per_skill(job_skills, self.skills).withColumn(
            "uploaded_count", col("job_count")
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("job_count", "uploaded_count")
        ]
        return counts.unionByName(increments).groupBy("skill_name").agg(*sum_exprs)
