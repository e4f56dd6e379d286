"""DuckDB reference queries for `stationflow.plans.availability`."""

from stationflow.plans.shared_sql import POSITIONS_CTE, READINGS_CTE

STATION_DIRECTORY = f"""
WITH {POSITIONS_CTE},
seen AS (
    SELECT stt_id, first(stt_nm ORDER BY crt_dttm DESC, stt_nm DESC) FILTER (stt_nm IS NOT NULL) AS stt_nm,
           min(crt_dttm) AS first_dttm, max(crt_dttm) AS last_dttm
    FROM rent_history GROUP BY stt_id
)
SELECT stt_id, stt_nm, lttd, lgtd, first_dttm, last_dttm FROM seen LEFT JOIN positions USING (stt_id)
"""

STOCKOUT_EPISODES = f"""
WITH {READINGS_CTE},
empty AS (
    SELECT *, sum(if(prev_prk_cnt <= 0 AND since_s <= 600, 0, 1))
              OVER (PARTITION BY stt_id ORDER BY crt_dttm) AS episode
    FROM counted WHERE lst_prk_cnt <= 0
)
SELECT stt_id, min(crt_dttm) AS start_dttm, max(crt_dttm) AS last_empty_dttm,
       last(if(until_s <= 600, next_dttm, NULL) ORDER BY crt_dttm) AS refill_dttm, count(*) AS reading_cnt,
       date_diff('second', start_dttm, coalesce(refill_dttm, last_empty_dttm)) AS duration_s
FROM empty
GROUP BY stt_id, episode
"""

STUCK_COUNTERS = f"""
WITH {READINGS_CTE},
numbered AS (
    SELECT *, sum(if(prev_prk_cnt = lst_prk_cnt, 0, 1)) OVER (PARTITION BY stt_id ORDER BY crt_dttm) AS run
    FROM counted
)
SELECT stt_id, min(crt_dttm) AS start_dttm, max(crt_dttm) AS end_dttm, lst_prk_cnt AS prk_cnt,
       count(*) AS reading_cnt, bool_or(next_dttm IS NULL) AS ongoing
FROM numbered
GROUP BY stt_id, run, lst_prk_cnt
HAVING prk_cnt > 0 AND reading_cnt >= 10 AND date_diff('second', start_dttm, end_dttm) >= 21600
"""

TIME_WEIGHTED_AVAILABILITY = f"""
WITH {READINGS_CTE},
hours AS (
    SELECT *, date_trunc('hour', crt_dttm)::TIMESTAMP + to_hours(unnest([0, 1])) AS hour_start
    FROM counted WHERE until_s <= 600
),
pieces AS (
    SELECT *, date_diff('second', greatest(crt_dttm, hour_start),
                        least(next_dttm, hour_start + INTERVAL 1 HOUR)) AS s
    FROM hours
)
SELECT stt_id, hour_start, sum(s)::BIGINT AS covered_s, sum(if(lst_prk_cnt <= 0, s, 0))::BIGINT AS empty_s,
       sum(lst_prk_cnt * s) / sum(s) AS mean_prk_cnt
FROM pieces
WHERE s > 0
GROUP BY stt_id, hour_start
"""

AVAILABILITY_RESAMPLE = f"""
WITH {READINGS_CTE},
reach AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, crt_dttm) + to_minutes(unnest([0, 5, 10])) AS grid_dttm
    FROM counted
)
SELECT stt_id, grid_dttm, arg_max(lst_prk_cnt, crt_dttm) AS prk_cnt,
       date_diff('second', max(crt_dttm), grid_dttm) AS age_s
FROM reach
WHERE grid_dttm >= crt_dttm
GROUP BY stt_id, grid_dttm
"""

STATION_STOCK_TREND = f"""
WITH {READINGS_CTE},
points AS (
    SELECT stt_id, avg(lst_prk_cnt) AS y,
           min(crt_dttm)::DATE - (min(min(crt_dttm)) OVER (PARTITION BY stt_id))::DATE AS x
    FROM counted WHERE ymd < (SELECT max(ymd) FROM rent_history) GROUP BY stt_id, ymd
),
lines AS (
    SELECT stt_id, count(*) AS day_cnt, regr_slope(y, x) AS slope, regr_intercept(y, x) AS level,
           level + slope * (max(x) + 7) AS later
    FROM points GROUP BY stt_id HAVING count(*) >= 3
)
SELECT stt_id, day_cnt, if(abs(slope) < 1e-9, 0, slope) AS slope_per_day,
       if(abs(level) < 1e-9, 0, level) AS start_level, if(abs(later) < 1e-9, 0, later) AS level_in_week
FROM lines
"""
