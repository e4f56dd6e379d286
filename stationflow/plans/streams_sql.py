"""DuckDB reference queries for the final output tables of `stationflow.plans.streams`."""

from stationflow.plans.shared_sql import (
    DECODED_CTES,
    MEANS_CTE,
    REQUESTS_CTE,
    STREAM_CTES,
    cumulative_stats_sql,
    day_type,
    parse_integer_sql,
    json_object_sql,
    build_stream_ctes,
    build_upload_ctes,
)

STREAM_RENT_RETURN = f"WITH {STREAM_CTES} SELECT * FROM flows"

STREAM_HOLD_BACK = (
    f"WITH {DECODED_CTES},{build_stream_ctes('decoded', 600)} SELECT * FROM flows"
)

# Treat the saved state as an initial poll that arrives before all other messages.
STREAM_RESUME_FROM_STATE = f"""
WITH {DECODED_CTES},
resumed AS (
    SELECT * FROM decoded WHERE crt_dttm > ALL (SELECT last_dttm FROM saved_state)
    UNION ALL BY NAME
    SELECT TIMESTAMP '0001-01-01' AS msg_ts, stt_id, (SELECT max(last_dttm) FROM saved_state) AS crt_dttm,
           max(lst_prk_cnt) AS tot_prk_cnt
    FROM saved_state GROUP BY stt_id
),{build_stream_ctes("resumed")}
SELECT * FROM flows
"""

LATE_MESSAGES = f"""
WITH {STREAM_CTES}
SELECT msg_partition, msg_offset, stt_id, crt_dttm, clock_dttm,
       date_diff('second', crt_dttm, clock_dttm) AS late_by_s
FROM arrivals
WHERE crt_dttm < clock_dttm
"""

STREAM_HOURLY_STATS = f"WITH {STREAM_CTES} {cumulative_stats_sql('flows')}"

STREAM_SLIDING_DEMAND = f"""
WITH {STREAM_CTES}
SELECT stt_id, time_bucket(INTERVAL 10 MINUTES, crt_dttm) - to_minutes(minutes_back) AS period_start,
       count(*) AS reading_cnt, sum(rent_cnt)::BIGINT AS rent_total, sum(return_cnt)::BIGINT AS return_total
FROM (SELECT *, unnest([0, 10, 20]) AS minutes_back FROM flows)
GROUP BY stt_id, period_start
"""

STREAM_STOCKOUT_ALERTS = f"""
WITH {STREAM_CTES},
alerts AS (
    SELECT stt_id, crt_dttm, lst_prk_cnt, lst_prk_cnt <= 0 AS raised
    FROM flows WHERE lst_prk_cnt <= 0 OR lst_prk_cnt >= 3
    QUALIFY raised <> lag(lst_prk_cnt <= 0, 1, false) OVER (PARTITION BY stt_id ORDER BY crt_dttm)
)
SELECT stt_id, crt_dttm, if(raised, 'raised', 'cleared') AS alert_type, lst_prk_cnt,
       if(raised, NULL,
          date_diff('second', lag(crt_dttm) OVER (PARTITION BY stt_id ORDER BY crt_dttm), crt_dttm))
           AS open_s
FROM alerts
"""

STREAM_STATION_SILENCES = f"""
WITH {STREAM_CTES},
reports AS (
    SELECT *, lead(crt_dttm) OVER (PARTITION BY stt_id, session_id ORDER BY crt_dttm) AS next_dttm
    FROM observations
)
SELECT stt_id, crt_dttm AS last_seen_dttm, coalesce(next_dttm, session_end_dttm) AS until_dttm,
       date_diff('second', crt_dttm, until_dttm) AS silent_s, next_dttm IS NOT NULL AS resumed
FROM reports
WHERE silent_s > 600
"""

STREAM_FORECAST_DEVIATION = f"""
WITH {STREAM_CTES}, {MEANS_CTE},
hours AS (
    SELECT stt_id, ymd, hh, {day_type("min(crt_dttm)")} AS day_type, count(*) AS reading_cnt,
           avg(lst_prk_cnt) AS actual_mean
    FROM flows WHERE lst_prk_cnt IS NOT NULL GROUP BY stt_id, ymd, hh
)
SELECT hours.*, expected_prk_cnt AS expected_mean, actual_mean / nullif(expected_prk_cnt, 0) AS actual_ratio
FROM hours LEFT JOIN means USING (stt_id, hh, day_type)
"""

STREAM_FORECAST_OUTCOMES = f"""
WITH {STREAM_CTES}, {MEANS_CTE}, {REQUESTS_CTE},
asked AS (
    SELECT request_id, stt_id, target_dttm, expected_prk_cnt
    FROM requests LEFT JOIN means USING (stt_id, hh, day_type)
    WHERE stt_id IS NOT NULL AND target_dttm IS NOT NULL
),
found AS (
    SELECT request_id, min(crt_dttm) AS observed_dttm, arg_min(lst_prk_cnt, crt_dttm) AS actual_prk_cnt
    FROM asked JOIN flows USING (stt_id)
    WHERE lst_prk_cnt IS NOT NULL AND crt_dttm BETWEEN target_dttm AND target_dttm + INTERVAL 600 SECONDS
    GROUP BY request_id
)
SELECT request_id, stt_id, target_dttm, observed_dttm, actual_prk_cnt, expected_prk_cnt,
       abs(expected_prk_cnt - actual_prk_cnt) AS abs_error
FROM asked LEFT JOIN found USING (request_id)
"""

STREAM_STATION_BOARD = f"""
WITH {DECODED_CTES},
seen AS (
    SELECT stt_id, max(crt_dttm) AS last_seen_dttm FROM decoded WHERE stt_id IS NOT NULL GROUP BY stt_id
),
newest AS (
    SELECT stt_id, crt_dttm AS counted_dttm, tot_prk_cnt, tot_rack_cnt, stt_nm
    FROM decoded WHERE tot_prk_cnt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stt_id ORDER BY crt_dttm DESC, msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT * FROM seen LEFT JOIN newest USING (stt_id)
"""

STREAM_BROKER_SUBSCRIPTION = STREAM_RENT_RETURN

SUBSCRIPTION_LEDGER = """
SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS message_cnt, max(msg_offset) - min(msg_offset) + 1 - count(*) AS skipped_cnt,
       max(msg_ts) AS last_msg_ts
FROM station_messages
GROUP BY topic, msg_partition
"""

STREAM_PERSON_INGEST = f"""
SELECT v ->> 'name' AS name, v ->> '$.address.country' AS country, v ->> '$.address.city' AS city,
       {parse_integer_sql("trim(v ->> 'age', ' ')", "INT")} AS age
FROM (SELECT {json_object_sql("msg_value")} AS v FROM person_messages)
"""

STREAM_PERSON_DEMOGRAPHICS = f"""
SELECT country, city, count(*) AS message_cnt, count(age) AS age_cnt, avg(age) AS mean_age,
       min(age) AS min_age, max(age) AS max_age
FROM ({STREAM_PERSON_INGEST})
GROUP BY country, city
"""

STREAM_SKILL_UPLOADS = f"""
WITH {build_upload_ctes("job_skills")},
adverts AS (
    SELECT job_id, skill_abr, false AS uploaded FROM job_skills
    UNION ALL
    SELECT {parse_integer_sql("fields[1]", "BIGINT")} AS job_id, fields[2], true
    FROM records WHERE len(fields) = 2 AND job_id IS NOT NULL
)
SELECT skill_name, count(job_id) AS job_count, count(*) FILTER (uploaded) AS uploaded_count
FROM adverts JOIN skills USING (skill_abr)
GROUP BY skill_name
"""
