"""DuckDB reference queries for the plans in `stationflow.plans.workforce`."""

from stationflow.plans.shared_sql import (
    parse_integer_sql,
    parse_timestamp_sql,
    build_upload_ctes,
)

LOAD_EMPLOYEE_COUNTS_CSV = f"""
WITH {build_upload_ctes("employee_counts")}
SELECT file_id, {parse_integer_sql("fields[1]", "BIGINT")} AS company_id,
       {parse_integer_sql("fields[2]", "BIGINT")} AS employee_count,
       {parse_integer_sql("fields[3]", "BIGINT")} AS follower_count, {parse_timestamp_sql("fields[4]")} AS time_recorded,
       len(fields) <> 4
       OR list_count(fields) <> list_count([company_id, employee_count, follower_count, year(time_recorded)])
           AS malformed
FROM records
"""

LOAD_COMPANY_INDUSTRIES_CSV = f"""
WITH {build_upload_ctes("company_industries")}
SELECT file_id, {parse_integer_sql("fields[1]", "BIGINT")} AS company_id, fields[2] AS industry,
       len(fields) <> 2 OR (fields[1] IS NOT NULL AND company_id IS NULL) AS malformed
FROM records
"""

UPSERT_COMPANY_HEADCOUNTS = f"""
WITH candidates AS (
    SELECT *, true AS is_stored FROM employee_counts
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM ({LOAD_EMPLOYEE_COUNTS_CSV}) WHERE NOT malformed
)
SELECT company_id, employee_count, follower_count, time_recorded,
       CASE WHEN is_stored THEN 'keep' WHEN bool_or(is_stored) OVER (PARTITION BY company_id) THEN 'update'
            ELSE 'insert' END AS change_type
FROM candidates
WHERE company_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company_id
    ORDER BY time_recorded DESC NULLS LAST, employee_count DESC NULLS LAST, follower_count DESC NULLS LAST,
             is_stored DESC) = 1
"""

INDUSTRY_HEADCOUNT_GROWTH = """
WITH companies AS (
    SELECT company_id, first(employee_count ORDER BY time_recorded, employee_count DESC) AS first_count,
           first(employee_count ORDER BY time_recorded DESC, employee_count DESC) AS latest_count
    FROM employee_counts WHERE employee_count IS NOT NULL AND time_recorded IS NOT NULL GROUP BY company_id
)
SELECT industry, count(*) AS company_cnt, sum(first_count)::BIGINT AS first_total,
       sum(latest_count)::BIGINT AS latest_total, median(latest_count::DOUBLE) AS median_latest,
       latest_total / nullif(first_total, 0) AS growth_ratio
FROM (SELECT DISTINCT * FROM company_industries WHERE industry IS NOT NULL) JOIN companies USING (company_id)
GROUP BY industry
"""

SKILL_PAIRS = """
WITH wanted AS (
    SELECT DISTINCT job_id, skill_name FROM job_skills JOIN skills USING (skill_abr)
    WHERE job_id IS NOT NULL AND skill_name IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY skill_name) AS jobs FROM wanted)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS job_count,
       count(*)::DOUBLE * (SELECT count(DISTINCT job_id) FROM wanted) / a.jobs / b.jobs AS lift
FROM counted a JOIN counted b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
GROUP BY a.skill_name, b.skill_name, a.jobs, b.jobs
"""
