"""DuckDB reference queries for `stationflow.plans.feed`."""

from stationflow.plans.shared_sql import DECODED_CTES, BACKFILL_CTES, VALID_COORDINATES

DECODE_SNAPSHOTS = f"WITH {DECODED_CTES} SELECT * FROM decoded"

QUARANTINE_MESSAGES = f"""
WITH {DECODED_CTES}
SELECT msg_partition, msg_offset,
       CASE WHEN k IS NULL THEN 'bad_key' WHEN crt_dttm IS NULL THEN 'bad_time'
            WHEN stt_id IS NULL THEN 'no_station' WHEN v IS NULL THEN 'bad_value'
            WHEN tot_prk_cnt IS NULL THEN 'bad_count' END AS reason,
       reason IN ('bad_key', 'bad_time', 'no_station') AS rejected
FROM parsed
WHERE reason IS NOT NULL
"""

DEDUP_OBSERVATIONS = f"""
WITH {BACKFILL_CTES}
SELECT stt_id, crt_dttm, stt_nm, tot_rack_cnt, tot_prk_cnt, stt_lttd, stt_lgtd, copy_cnt FROM observations
"""

TICK_SESSIONS = f"""
WITH {BACKFILL_CTES}
SELECT session_id, min(crt_dttm) AS first_dttm, max(crt_dttm) AS last_dttm, count(*) AS tick_cnt,
       sum(message_cnt)::BIGINT AS message_cnt, first(step_s ORDER BY crt_dttm) AS gap_before_s,
       min(warm_up_dttm) AS warm_up_dttm
FROM clock
GROUP BY session_id
"""

LAST_KNOWN_STATE = f"""
WITH {BACKFILL_CTES}
SELECT stt_id, arg_max(tot_prk_cnt, crt_dttm) FILTER (tot_prk_cnt IS NOT NULL) AS lst_prk_cnt,
       max(crt_dttm) AS last_seen_dttm, max(session_end_dttm) AS last_dttm
FROM observations
WHERE session_id = (SELECT max(session_id) FROM clock)
GROUP BY stt_id
"""

PARKED_FLEET_TIMELINE = f"""
WITH {BACKFILL_CTES},
held AS (
    SELECT session_id, crt_dttm AS since, tot_prk_cnt,
           lead(crt_dttm, 1, TIMESTAMP '9999-12-31 23:59:59.5')
               OVER (PARTITION BY stt_id, session_id ORDER BY crt_dttm) AS until
    FROM observations WHERE tot_prk_cnt IS NOT NULL
),
reporting AS (SELECT crt_dttm, count(*) AS stations FROM observations GROUP BY crt_dttm),
known AS (
    SELECT crt_dttm, count(*) AS stations, sum(tot_prk_cnt) AS bikes
    FROM clock JOIN held ON held.session_id = clock.session_id AND since <= crt_dttm AND crt_dttm < until
    GROUP BY crt_dttm
)
SELECT crt_dttm, coalesce(reporting.stations, 0) AS reporting_cnt, coalesce(known.stations, 0) AS known_cnt,
       coalesce(bikes, 0)::BIGINT AS parked_total
FROM clock LEFT JOIN reporting USING (crt_dttm) LEFT JOIN known USING (crt_dttm)
"""

STATION_ATTRIBUTE_HISTORY = f"""
WITH {BACKFILL_CTES},
described AS (
    SELECT stt_id, stt_nm, tot_rack_cnt, stt_lttd, stt_lgtd, crt_dttm,
           row_number() OVER (PARTITION BY stt_id ORDER BY crt_dttm)
           - row_number() OVER (PARTITION BY stt_id, stt_nm, tot_rack_cnt, stt_lttd, stt_lgtd
                                ORDER BY crt_dttm) AS run
    FROM observations
    WHERE stt_nm IS NOT NULL AND tot_rack_cnt IS NOT NULL AND {VALID_COORDINATES}
)
SELECT stt_id, (row_number() OVER versions)::INT AS version_no, stt_nm, tot_rack_cnt, stt_lttd, stt_lgtd,
       min(crt_dttm) AS valid_from, lead(min(crt_dttm)) OVER versions AS valid_to, count(*) AS observation_cnt
FROM described
GROUP BY stt_id, stt_nm, tot_rack_cnt, stt_lttd, stt_lgtd, run
WINDOW versions AS (PARTITION BY stt_id ORDER BY min(crt_dttm))
"""

RACK_OCCUPANCY = f"""
WITH {BACKFILL_CTES}
SELECT stt_id, strftime(crt_dttm, '%Y%m%d') AS ymd, count(*) AS observation_cnt,
       avg(tot_prk_cnt / tot_rack_cnt) AS mean_fill, max(tot_prk_cnt / tot_rack_cnt) AS max_fill,
       count(*) FILTER (tot_prk_cnt = 0) AS empty_cnt,
       count(*) FILTER (tot_prk_cnt >= tot_rack_cnt) AS full_cnt
FROM observations
WHERE tot_rack_cnt > 0 AND tot_prk_cnt >= 0
GROUP BY stt_id, ymd
"""

OFFSET_GAP_AUDIT = """
WITH logs AS (
    SELECT 'station_messages' AS log_name, msg_partition, msg_offset, msg_ts FROM station_messages
    UNION ALL
    SELECT 'person_messages', msg_partition, msg_offset, msg_ts FROM person_messages
)
SELECT log_name, msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER in_order - 1 AS missing_cnt,
       lag(msg_ts) OVER in_order AS ts_before, msg_ts AS ts_after
FROM logs
WINDOW in_order AS (PARTITION BY log_name, msg_partition ORDER BY msg_offset)
QUALIFY missing_cnt > 0
"""

FEED_FIELD_PROFILE = f"""
WITH {DECODED_CTES}
SELECT strftime(msg_ts, '%Y%m%d') AS ymd, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(field.type)
            ELSE 'number' END AS json_type,
       count(*) AS message_cnt, min(msg_ts) AS first_msg_ts,
       field_name IN ('STT_NM', 'TOT_RACK_CNT', 'TOT_PRK_CNT', 'STT_LTTD', 'STT_LGTD') AS declared
FROM parsed, json_each(v) AS field
GROUP BY 1, 2, 3
"""
