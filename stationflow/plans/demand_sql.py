"""DuckDB reference queries for `stationflow.plans.demand`."""

from stationflow.plans.shared_sql import READINGS_CTE, VALID_COORDINATES

_TOTALS = "sum(rent_cnt)::BIGINT AS rent_total, sum(return_cnt)::BIGINT AS return_total"

LATEST_DAY_BOARD = f"""
WITH {READINGS_CTE}
SELECT stt_id, ymd, count(*) AS reading_cnt, {_TOTALS}, max(crt_dttm) AS last_dttm,
       arg_max(lst_prk_cnt, crt_dttm) FILTER (lst_prk_cnt IS NOT NULL) AS current_prk_cnt
FROM readings
WHERE ymd = (SELECT max(ymd) FROM rent_history)
GROUP BY stt_id, ymd
"""

NETWORK_DEMAND_ROLLUP = f"""
WITH {READINGS_CTE}
SELECT CASE WHEN ymd IS NULL THEN 'all' WHEN hh IS NULL THEN 'day' ELSE 'hour' END AS grain,
       ymd, hh, {_TOTALS},
       rent_total - return_total AS net_outflow, count(DISTINCT stt_id) AS station_cnt,
       count(DISTINCT stt_id) FILTER (rent_cnt > 0) AS renting_station_cnt
FROM readings
GROUP BY ROLLUP (ymd, hh)
HAVING count(*) > 0
"""

TOP_STATIONS_DAILY = f"""
WITH {READINGS_CTE}, daily AS (SELECT ymd, stt_id, {_TOTALS} FROM readings GROUP BY ymd, stt_id)
SELECT ymd, (row_number() OVER (PARTITION BY ymd ORDER BY rent_total DESC, stt_id))::INT AS place, stt_id,
       rent_total, return_total, rent_total / sum(rent_total) OVER (PARTITION BY ymd) AS rent_share
FROM daily
WHERE rent_total > 0
QUALIFY place <= 10
"""

STATION_PEAK_HOURS = f"""
WITH {READINGS_CTE},
means AS (
    SELECT stt_id, day_type, hh, sum(rent_cnt) / count(DISTINCT ymd) AS rents,
           sum(return_cnt) / count(DISTINCT ymd) AS returned
    FROM readings GROUP BY stt_id, day_type, hh
)
SELECT stt_id, day_type, first(hh ORDER BY rents DESC, hh) AS peak_rent_hh, max(rents) AS peak_rent_mean,
       first(hh ORDER BY returned DESC, hh) AS peak_return_hh, max(returned) AS peak_return_mean
FROM means
GROUP BY stt_id, day_type
"""

DEMAND_HEATMAP = f"""
WITH {READINGS_CTE}
SELECT CASE WHEN {VALID_COORDINATES} THEN floor(stt_lttd::DECIMAL(33, 30) * 100)::INT END AS cell_y,
       CASE WHEN {VALID_COORDINATES} THEN floor(stt_lgtd::DECIMAL(33, 30) * 100)::INT END AS cell_x,
       hh, {_TOTALS}, count(DISTINCT stt_id) AS station_cnt
FROM readings
GROUP BY cell_y, cell_x, hh
"""

WEEK_OVER_WEEK_DEMAND = f"""
WITH {READINGS_CTE},
daily AS (SELECT stt_id, ymd, min(crt_dttm)::DATE AS day, {_TOTALS} FROM readings GROUP BY stt_id, ymd)
SELECT stt_id, today.ymd, today.rent_total,
       max(earlier.rent_total) FILTER (today.day - earlier.day = 7) AS week_ago_total,
       today.rent_total / nullif(week_ago_total, 0) AS week_ratio,
       (sum(earlier.rent_total) FILTER (today.day - earlier.day < 7))::BIGINT AS trailing_total,
       count(*) FILTER (today.day - earlier.day < 7) AS trailing_day_cnt
FROM daily today JOIN daily earlier USING (stt_id)
WHERE earlier.day <= today.day
GROUP BY stt_id, today.ymd, today.rent_total
"""

REQUIRED_OPENING_STOCK = f"""
WITH {READINGS_CTE},
balances AS (
    SELECT *,
           (sum(rent_cnt::BIGINT - return_cnt) OVER (PARTITION BY stt_id, ymd ORDER BY crt_dttm))::BIGINT
               AS balance
    FROM readings
)
SELECT stt_id, ymd, greatest(max(balance), 0) AS bikes_needed, greatest(-min(balance), 0) AS racks_needed,
       arg_max(balance, crt_dttm) AS net_outflow,
       CASE WHEN max(balance) > 0 THEN first(crt_dttm ORDER BY balance DESC, crt_dttm) END AS peak_dttm
FROM balances
GROUP BY stt_id, ymd
"""

BULK_MOVE_SPLIT = f"""
WITH {READINGS_CTE}
SELECT stt_id, ymd,
       sum(if(rent_cnt < 8, rent_cnt, 0))::BIGINT AS rider_rents,
       sum(if(return_cnt < 8, return_cnt, 0))::BIGINT AS rider_returns,
       sum(if(rent_cnt >= 8, rent_cnt, 0))::BIGINT AS bulk_out,
       sum(if(return_cnt >= 8, return_cnt, 0))::BIGINT AS bulk_in,
       count(*) FILTER (rent_cnt >= 8 OR return_cnt >= 8) AS bulk_move_cnt
FROM readings
GROUP BY stt_id, ymd
"""

DEMAND_ANOMALIES = f"""
WITH {READINGS_CTE},
hours AS (SELECT stt_id, ymd, hh, day_type, {_TOTALS} FROM readings GROUP BY stt_id, ymd, hh, day_type),
baselines AS (
    SELECT *, count(*) OVER earlier AS n, sum(rent_total) OVER earlier AS total,
           sum(rent_total::HUGEINT * rent_total) OVER earlier AS squares,
           stddev_samp(rent_total) OVER earlier AS baseline_sd
    FROM hours
    WINDOW earlier AS (
        PARTITION BY stt_id, hh, day_type ORDER BY ymd ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT stt_id, ymd, hh, day_type, rent_total, n AS baseline_cnt, total / n AS baseline_mean, baseline_sd,
       (rent_total - total / n) / baseline_sd AS z_score
FROM baselines
WHERE n >= 5 AND n * squares > total * total
  AND (n * rent_total - total) * (n * rent_total - total) * (n - 1) > 9 * n * (n * squares - total * total)
"""

LOST_DEMAND_ESTIMATE = f"""
WITH {READINGS_CTE}
SELECT stt_id, hh,
       sum(if(lst_prk_cnt <= 0, until_s, 0))::BIGINT AS empty_s,
       sum(if(lst_prk_cnt > 0, until_s, 0))::BIGINT AS stocked_s,
       sum(if(lst_prk_cnt > 0, next_rent_cnt, 0))::BIGINT AS stocked_rents,
       stocked_rents::DOUBLE * empty_s / nullif(stocked_s, 0) AS lost_rents
FROM counted
WHERE until_s <= 600
GROUP BY stt_id, hh
HAVING empty_s > 0
"""
