"""Plans that process the company and job posting exports."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.analytics import workforce
from stationflow.jobs import exports
from stationflow.sources.tables import read_table, read_tables, read_uploads
from stationflow.storage.workspace import Workspace


def load_employee_counts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded headcount files, with malformed records flagged and quarantined."""
    uploads = read_uploads(spark, data_dir, "employee_counts")
    return exports.load_uploads(Workspace.scratch(spark), uploads, "employee_counts")


def load_company_industries_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded industry files, which may contain multiline quoted fields."""
    uploads = read_uploads(spark, data_dir, "company_industries")
    return exports.load_uploads(Workspace.scratch(spark), uploads, "company_industries")


def upsert_company_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded headcounts, keeping the latest record for each company."""
    uploads = read_uploads(spark, data_dir, "employee_counts")
    return exports.upsert_headcounts(
        Workspace.scratch(spark),
        uploads,
        read_table(spark, data_dir, "employee_counts"),
    )


def industry_headcount_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company count, total and median headcount, and headcount growth per industry."""
    return workforce.industry_growth(
        *read_tables(spark, data_dir, "employee_counts", "company_industries")
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of skills that co-occur in job postings."""
    return workforce.skill_pairs(*read_tables(spark, data_dir, "job_skills", "skills"))
