"""Explicit schemas for all input tables. Schema inference is never used."""

MESSAGES = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_ts timestamp_ntz"
)
RENT_HISTORY = (
    "stt_id string, stt_nm string, rent_cnt int, return_cnt int, lst_prk_cnt int, "
    "stt_lttd string, stt_lgtd string, crt_dttm timestamp_ntz, ymd string, hh string"
)
HOURLY_STATS = "stt_id string, hh string, day_type string, sum_prk_cnt bigint, total_data_cnt bigint"
SAVED_STATE = "stt_id string, lst_prk_cnt int, last_dttm timestamp_ntz"
HOLIDAY_CALENDAR = "ymd string, holiday_nm string"
FORECAST_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, stt_id string, target_dttm timestamp_ntz, "
    "req_lttd double, req_lgtd double"
)
PERSONS = "name string, country string, city string, age int"
EMPLOYEE_COUNTS = "company_id bigint, employee_count bigint, follower_count bigint, time_recorded timestamp_ntz"
COMPANY_INDUSTRIES = "company_id bigint, industry string"
JOB_SKILLS = "job_id bigint, skill_abr string"
SKILLS = "skill_abr string, skill_name string"
CSV_UPLOADS = "file_id bigint, data_set string, file_text string"

TABLES = {
    "station_messages": MESSAGES,
    "rent_history": RENT_HISTORY,
    "prior_hourly_stats": HOURLY_STATS,
    "saved_state": SAVED_STATE,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "forecast_requests": FORECAST_REQUESTS,
    "person_messages": MESSAGES,
    "employee_counts": EMPLOYEE_COUNTS,
    "company_industries": COMPANY_INDUSTRIES,
    "job_skills": JOB_SKILLS,
    "skills": SKILLS,
    "csv_uploads": CSV_UPLOADS,
}


def columns(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string from this module."""
    return [column.split()[0] for column in schema.split(",")]
