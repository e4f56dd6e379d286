"""DuckDB reference queries for the plans in `stationflow.plans.statistics`."""

from stationflow.plans.shared_sql import (
    READINGS_CTE,
    STREAM_CTES,
    cumulative_stats_sql,
    day_type,
)

DAILY_STATION_STATS = f"""
SELECT ymd, stt_id, hh, {day_type("min(crt_dttm)")} AS day_type,
       sum(lst_prk_cnt)::BIGINT AS daily_sum, count(lst_prk_cnt) AS daily_cnt
FROM rent_history
GROUP BY ymd, stt_id, hh
"""

DAILY_STATS_MERGE = f"""
WITH last_day AS (SELECT * FROM rent_history WHERE ymd = (SELECT max(ymd) FROM rent_history))
{cumulative_stats_sql("last_day")}
"""

STATS_CATCH_UP = f"""
WITH closed AS (SELECT * FROM rent_history WHERE ymd < (SELECT max(ymd) FROM rent_history))
SELECT *, (SELECT max(ymd) FROM closed) AS applied_ymd FROM ({cumulative_stats_sql("closed")})
"""

STATS_RESTATEMENT = f"""
WITH {READINGS_CTE}, inflated AS ({cumulative_stats_sql("rent_history")}), restated AS ({cumulative_stats_sql("readings")})
SELECT stt_id, hh, day_type, inflated.sum_prk_cnt AS old_sum, inflated.total_data_cnt AS old_cnt,
       restated.sum_prk_cnt AS new_sum, restated.total_data_cnt AS new_cnt, new_sum / new_cnt AS new_mean
FROM inflated JOIN restated USING (stt_id, hh, day_type)
WHERE old_cnt <> new_cnt
"""

HOLIDAY_RECLASSIFICATION = f"""
WITH moved AS (
    SELECT stt_id, hh, sum(lst_prk_cnt)::BIGINT AS moved_sum, count(*) AS moved_cnt
    FROM rent_history
    WHERE lst_prk_cnt IS NOT NULL AND isodow(crt_dttm) <= 5 AND ymd IN (SELECT ymd FROM holiday_calendar)
    GROUP BY stt_id, hh
)
SELECT moved.*,
       sum(if(day_type = 'WEEKDAY', sum_prk_cnt, 0))::BIGINT AS weekday_sum,
       sum(if(day_type = 'WEEKDAY', total_data_cnt, 0))::BIGINT AS weekday_cnt,
       sum(if(day_type = 'WEEKDAY', 0, sum_prk_cnt))::BIGINT AS day_off_sum,
       sum(if(day_type = 'WEEKDAY', 0, total_data_cnt))::BIGINT AS day_off_cnt
FROM moved JOIN ({cumulative_stats_sql("rent_history")}) USING (stt_id, hh)
GROUP BY ALL
"""

WEEKDAY_HOUR_MEANS = """
SELECT stt_id, (isodow(crt_dttm) - 1)::INT AS day_of_week, hh,
       coalesce(sum(lst_prk_cnt), 0)::BIGINT AS sum_prk_cnt,
       count(lst_prk_cnt) AS total_data_cnt, count(DISTINCT ymd) FILTER (lst_prk_cnt IS NOT NULL) AS day_cnt,
       avg(lst_prk_cnt) AS mean_prk_cnt
FROM rent_history
GROUP BY stt_id, day_of_week, hh
"""

FEED_TO_FORECAST_TABLE = f"""
WITH {STREAM_CTES},
lake AS (SELECT * FROM rent_history UNION ALL BY NAME SELECT * FROM flows),
closed AS (SELECT * FROM lake WHERE ymd < (SELECT max(ymd) FROM lake))
SELECT *, sum_prk_cnt / nullif(total_data_cnt, 0) AS mean_prk_cnt FROM ({cumulative_stats_sql("closed")})
"""
