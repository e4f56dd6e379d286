"""DuckDB reference queries for the plans in `stationflow.plans.forecasts`."""

from stationflow.plans.shared_sql import (
    MEANS_CTE,
    POSITIONS_CTE,
    READINGS_CTE,
    REQUESTS_CTE,
    distance,
)

_NEARBY_CTES = f"""
{POSITIONS_CTE}, {MEANS_CTE}, {REQUESTS_CTE},
placed AS (
    SELECT * EXCLUDE (stt_id) FROM requests
    WHERE target_dttm IS NOT NULL AND abs(lttd) <= 90 AND abs(lgtd) <= 180 AND (lttd <> 0 OR lgtd <> 0)
),
distances AS (
    SELECT request_id, hh, day_type, stt_id, {distance("placed", "positions")} AS distance_m
    FROM placed, positions
),
nearby AS (SELECT * FROM distances LEFT JOIN means USING (stt_id, hh, day_type))"""

AVAILABILITY_FORECAST = f"""
WITH {MEANS_CTE}, {REQUESTS_CTE}
SELECT request_id, stt_id, hh, day_type, coalesce(total_data_cnt, 0) AS sample_cnt, expected_prk_cnt
FROM requests LEFT JOIN means USING (stt_id, hh, day_type)
"""

WEEKDAY_AVAILABILITY_FORECAST = """
WITH asked AS (
    SELECT request_id, stt_id, (isodow(target_dttm) - 1)::INT AS day_of_week,
           strftime(target_dttm, '%H') AS hh
    FROM forecast_requests
),
means AS (
    SELECT stt_id, (isodow(crt_dttm) - 1)::INT AS day_of_week, hh,
           count(lst_prk_cnt) AS counted, avg(lst_prk_cnt) AS expected_prk_cnt
    FROM rent_history GROUP BY ALL
)
SELECT asked.*, coalesce(counted, 0) AS sample_cnt, expected_prk_cnt
FROM asked LEFT JOIN means USING (stt_id, day_of_week, hh)
"""

AREA_AVAILABILITY_FORECAST = f"""
WITH {_NEARBY_CTES}
SELECT request_id, count(stt_id) AS station_cnt, count(expected_prk_cnt) AS forecast_cnt,
       sum(expected_prk_cnt) AS expected_prk_cnt
FROM placed LEFT JOIN (SELECT * FROM nearby WHERE distance_m <= 500) USING (request_id)
GROUP BY request_id
"""

NEAREST_STOCKED_STATIONS = f"""
WITH {_NEARBY_CTES}
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY distance_m, stt_id))::INT AS place,
       stt_id, distance_m, expected_prk_cnt
FROM nearby
WHERE distance_m <= 1000 AND expected_prk_cnt >= 1
QUALIFY place <= 3
"""

FORECAST_BACKTEST = f"""
WITH {READINGS_CTE},
earlier_days AS (
    SELECT stt_id, hh, day_type, ymd,
           sum(sum(lst_prk_cnt)) OVER earlier AS total, sum(count(*)) OVER earlier AS n
    FROM counted
    GROUP BY stt_id, hh, day_type, ymd
    WINDOW earlier AS (
        PARTITION BY stt_id, hh, day_type ORDER BY ymd ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
errors AS (
    SELECT ymd, day_type,
           (coalesce(sum_prk_cnt, 0) + coalesce(total, 0))
           / nullif(coalesce(total_data_cnt, 0) + coalesce(n, 0), 0) - lst_prk_cnt AS miss
    FROM counted
    JOIN earlier_days USING (stt_id, hh, day_type, ymd)
    LEFT JOIN prior_hourly_stats USING (stt_id, hh, day_type)
)
SELECT ymd, day_type, count(*) AS reading_cnt, count(miss) AS scored_cnt, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
FROM errors
GROUP BY ymd, day_type
"""

SERVICE_ZONES = f"""
WITH RECURSIVE {POSITIONS_CTE},
links AS MATERIALIZED (
    SELECT here.stt_id, there.stt_id AS other FROM positions here, positions there
    WHERE {distance("here", "there")} <= 500
),
reach AS (
    SELECT stt_id, other FROM links
    UNION
    SELECT reach.stt_id, links.other FROM reach JOIN links ON links.stt_id = reach.other
),
zones AS (SELECT stt_id, min(other) AS zone_id, count(*) AS zone_size FROM reach GROUP BY stt_id),
neighbours AS (SELECT stt_id, count(*) - 1 AS neighbour_cnt FROM links GROUP BY stt_id)
SELECT * FROM zones JOIN neighbours USING (stt_id)
"""
