"""Jobs that process the CSV exports of companies and job postings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, lit

from stationflow import schemas
from stationflow.analytics.workforce import (
    HEADCOUNT_RANK,
    IT_INDUSTRY,
    job_counts_per_skill,
    latest_headcounts,
    merge_headcounts,
)
from stationflow.operators.csv_records import parse_csv_records
from stationflow.operators.ranking import greatest_per_key
from stationflow.sources.files import read_csv
from stationflow.storage.scratch import cached, materialize
from stationflow.storage.workspace import Workspace

log = logging.getLogger(__name__)

HEADCOUNT_TABLE = "company_headcounts"


def headcount_report(
    spark: SparkSession,
    counts_csv: str,
    industries_csv: str,
    industry: str = IT_INDUSTRY,
    descending: bool = True,
) -> DataFrame:
    """Return the companies in an industry, sorted by latest headcount with nulls last.

    Parses each export once. Logs both record counts and the number of companies.
    """
    records = read_csv(spark, counts_csv, schemas.EMPLOYEE_COUNTS)
    headcounts = materialize(
        greatest_per_key(records, ["company_id"], HEADCOUNT_RANK, count_as="records")
    )
    record_cnt, company_cnt = headcounts.selectExpr(
        "coalesce(sum(records), 0)", "count(company_id)"
    ).first()

    industries = read_csv(spark, industries_csv, schemas.COMPANY_INDUSTRIES)
    industry_flags = materialize(
        industries.select("company_id", (col("industry") == industry).alias("wanted"))
    )
    log.info(
        "%d headcount records of %d companies, %d industry records",
        record_cnt,
        company_cnt,
        industry_flags.count(),
    )

    sort_order = desc_nulls_last if descending else asc_nulls_last
    report = (
        industry_flags.filter("wanted")
        .join(headcounts, "company_id")
        .select("company_id", "employee_count")
    )
    return report.orderBy(sort_order("employee_count"), "company_id")


def skill_report(
    spark: SparkSession,
    job_skills_csv: str,
    skills_csv: str,
    multiline: bool | None = None,
) -> DataFrame:
    """Count job postings per skill name, highest first, and log the skill count. See `read_csv` for ``multiline``."""
    job_skills = read_csv(spark, job_skills_csv, schemas.JOB_SKILLS, multiline)
    report = materialize(
        job_counts_per_skill(
            job_skills, read_csv(spark, skills_csv, schemas.SKILLS, multiline=True)
        )
    )
    log.info("%d skills have adverts", report.count())
    return report.orderBy(desc("job_count"), "skill_name")


def load_uploads(workspace: Workspace, files: DataFrame, dataset: str) -> DataFrame:
    """Load raw files (``file_id``, ``file_text``) using the declared schema of ``dataset``.

    Saves valid records to the table ``<dataset>_uploads``, and malformed records with their original text
    to ``<dataset>_quarantine``. Returns the union of both with a ``malformed`` flag.
    """
    with cached(parse_csv_records(files, schemas.TABLES[dataset])) as records:
        valid_df = records.filter("NOT malformed").drop("malformed", "record")
        loaded_df = workspace.save(f"{dataset}_uploads", valid_df)
        quarantined_df = workspace.save(
            f"{dataset}_quarantine", records.filter("malformed").drop("malformed")
        )
    return loaded_df.withColumn("malformed", lit(False)).unionByName(
        quarantined_df.drop("record").withColumn("malformed", lit(True))
    )


def upsert_headcounts(
    workspace: Workspace, files: DataFrame, initial_df: DataFrame | None = None
) -> DataFrame:
    """Upsert the valid records from raw files into `HEADCOUNT_TABLE`.

    If the table does not exist, it is initialized with each company's latest record in ``initial_df``.
    Returns the merged rows with each company's ``change_type``.
    """
    table = workspace.table(HEADCOUNT_TABLE, schemas.EMPLOYEE_COUNTS)
    table.create(None if initial_df is None else latest_headcounts(initial_df))
    snapshot = table.snapshot()
    incoming_df = parse_csv_records(files, schemas.EMPLOYEE_COUNTS).filter(
        "NOT malformed"
    )
    merged_df = materialize(merge_headcounts(snapshot.rows, incoming_df))
    table.publish(merged_df, snapshot)
    return merged_df
