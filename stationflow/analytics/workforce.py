"""Reports on the CSV exports of companies and job postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    greatest,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from stationflow.operators.joins import broadcast_if_small
from stationflow.operators.ranking import greatest_per_key, median, with_ranks
from stationflow.storage.scratch import materialize

# Default industry for the headcount report. Must match the value in the export exactly.
IT_INDUSTRY = "IT Services and IT Consulting"
HEADCOUNT_RANK = ["time_recorded", "employee_count", "follower_count"]

# Skill names are free text, so the broadcast row limit is lower than for fixed-width rows.
_SKILL_BROADCAST_LIMIT = 100_000


def latest_headcounts(headcounts: DataFrame) -> DataFrame:
    """Return the latest record for each company, breaking timestamp ties by the highest counts."""
    latest = greatest_per_key(
        headcounts.filter("company_id IS NOT NULL"), ["company_id"], HEADCOUNT_RANK
    )
    return latest.select(
        "company_id", "employee_count", "follower_count", "time_recorded"
    )


def merge_headcounts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each company's latest record across both inputs, with a ``change_type``. Stale updates are ignored."""
    record = struct(*HEADCOUNT_RANK)
    combined = existing.select("company_id", record.alias("stored")).unionByName(
        incoming.select("company_id", record.alias("delivered")),
        allowMissingColumns=True,
    )
    return (
        combined.filter("company_id IS NOT NULL")
        .groupBy("company_id")
        .agg(F.max("stored").alias("stored"), F.max("delivered").alias("delivered"))
        .withColumn("newest", greatest("stored", "delivered"))
        .selectExpr(
            "company_id",
            "newest.employee_count",
            "newest.follower_count",
            "newest.time_recorded",
            "IF(stored IS NULL, 'insert', IF(delivered > stored, 'update', 'keep')) AS change_type",
        )
    )


def industry_growth(headcounts: DataFrame, industries: DataFrame) -> DataFrame:
    """Compute first and latest total headcount, exact median company size and growth ratio per industry."""
    valid_headcounts = headcounts.dropna(
        subset=["company_id", "employee_count", "time_recorded"]
    )
    companies = valid_headcounts.groupBy("company_id").agg(
        expr(
            "min_by(employee_count, struct(time_recorded, ~employee_count)) AS first_count"
        ),
        expr(
            "max_by(employee_count, struct(time_recorded, employee_count)) AS latest_count"
        ),
    )
    size_histogram = (
        industries.dropna()
        .distinct()
        .join(companies, "company_id")
        .groupBy("industry", "latest_count")
        .agg(count("*").alias("companies"), F.sum("first_count").alias("first_count"))
    )
    return (
        with_ranks(size_histogram, ["industry"], "latest_count", "companies")
        .groupBy("industry")
        .agg(
            expr("sum(companies) AS company_cnt"),
            expr("sum(first_count) AS first_total"),
            expr("sum(latest_count * companies) AS latest_total"),
            median("latest_count").alias("median_latest"),
        )
        .withColumn("growth_ratio", try_divide("latest_total", "first_total"))
    )


def job_counts_per_skill(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute ``job_count`` per ``skill_name``, aggregating before the join to avoid skew from popular skills."""
    counts_by_code = job_skills.groupBy("skill_abr").agg(
        count("job_id").alias("adverts")
    )
    joined = counts_by_code.join(
        broadcast_if_small(skills, skills.count(), _SKILL_BROADCAST_LIMIT), "skill_abr"
    )
    return joined.groupBy("skill_name").agg(F.sum("adverts").alias("job_count"))


def skill_pairs(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` for each pair of skills.

    Each posting's skill set is bounded by the size of the skills lookup table. Postings with identical skill
    sets are aggregated before pairs are generated.
    """
    skill_lookup = broadcast_if_small(
        skills.dropna(), skills.count(), _SKILL_BROADCAST_LIMIT
    )
    skill_sets = materialize(
        job_skills.dropna()
        .join(skill_lookup, "skill_abr")
        .groupBy("job_id")
        .agg(sort_array(collect_set("skill_name")).alias("names"))
        .groupBy("names")
        .agg(count("*").alias("jobs"))
    )
    exploded_skills = skill_sets.select(
        "names", "jobs", posexplode("names").alias("position", "skill_a")
    )
    skill_counts = exploded_skills.groupBy("skill_a").agg(F.sum("jobs"))
    pair_counts = (
        exploded_skills.withColumn(
            "skill_b", expr("explode(slice(names, position + 2, size(names)))")
        )
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("jobs").alias("job_count"))
    )
    total_jobs = skill_sets.select(F.sum("jobs")).scalar()
    lift = col("job_count") / col("a_jobs") * total_jobs / col("b_jobs")
    return (
        pair_counts.join(skill_counts.toDF("skill_a", "a_jobs"), "skill_a")
        .join(skill_counts.toDF("skill_b", "b_jobs"), "skill_b")
        .select("skill_a", "skill_b", "job_count", lift.alias("lift"))
    )
