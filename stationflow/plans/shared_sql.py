"""DuckDB SQL fragments shared by the plans' reference queries.

The reference queries define each plan's expected output as simply as possible, using global windows and
cross joins that would not scale. They validate results on small datasets and are never run by the library.
"""


def json_object_sql(payload: str) -> str:
    """Build SQL that decodes the payload to text, or yields null if it is not a UTF-8 JSON object."""
    text_expr = f"try(decode({payload}))"
    return f"CASE WHEN json_valid({text_expr}) THEN CASE WHEN json_type({text_expr}) = 'OBJECT' THEN {text_expr} END END"


def parse_integer_sql(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"


def day_type(timestamp: str) -> str:
    return f"""CASE WHEN isodow({timestamp}) > 5
                      OR strftime({timestamp}, '%Y%m%d') IN (SELECT ymd FROM holiday_calendar)
                    THEN 'HOLIDAY_OR_WEEKEND' ELSE 'WEEKDAY' END"""


def distance(left: str, right: str) -> str:
    """Build SQL for the haversine distance in metres between two relations' ``lttd``/``lgtd`` coordinates."""
    return f"""2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians({right}.lttd - {left}.lttd) / 2), 2)
        + cos(radians({left}.lttd)) * cos(radians({right}.lttd))
          * pow(sin(radians({right}.lgtd - {left}.lgtd) / 2), 2))))"""


def cumulative_stats_sql(relation: str) -> str:
    """Build a query that aggregates the prior statistics together with the lake rows in ``relation``."""
    return f"""
    SELECT stt_id, hh, day_type,
           coalesce(sum(sum_prk_cnt), 0)::BIGINT AS sum_prk_cnt, sum(total_data_cnt)::BIGINT AS total_data_cnt
    FROM (
        SELECT stt_id, hh, day_type, sum_prk_cnt, total_data_cnt FROM prior_hourly_stats
        UNION ALL
        SELECT stt_id, hh, {day_type("crt_dttm")}, lst_prk_cnt, (lst_prk_cnt IS NOT NULL)::INT FROM {relation}
    )
    GROUP BY stt_id, hh, day_type"""


VALID_COORDINATES = r"""(
    regexp_full_match(stt_lttd, '-?\d+(\.\d+)?') AND regexp_full_match(stt_lgtd, '-?\d+(\.\d+)?')
    AND abs(try_cast(stt_lttd AS DOUBLE)) <= 90 AND abs(try_cast(stt_lgtd AS DOUBLE)) <= 180
    AND (try_cast(stt_lttd AS DOUBLE) <> 0 OR try_cast(stt_lgtd AS DOUBLE) <> 0))"""

DECODED_CTES = f"""
payloads AS (
    SELECT msg_partition, msg_offset, msg_ts, {json_object_sql("msg_key")} AS k, {json_object_sql("msg_value")} AS v
    FROM station_messages
),
parsed AS MATERIALIZED (
    SELECT msg_partition, msg_offset, msg_ts,
           k ->> 'STT_ID' AS stt_id,
           {parse_timestamp_sql("k ->> 'CRT_DTTM'")} AS crt_dttm,
           v ->> 'STT_NM' AS stt_nm,
           {parse_integer_sql("trim(v ->> 'TOT_RACK_CNT', ' ')", "INT")} AS tot_rack_cnt,
           {parse_integer_sql("trim(v ->> 'TOT_PRK_CNT', ' ')", "INT")} AS tot_prk_cnt,
           v ->> 'STT_LTTD' AS stt_lttd, v ->> 'STT_LGTD' AS stt_lgtd, k, v
    FROM payloads
),
decoded AS (SELECT * EXCLUDE (k, v) FROM parsed WHERE crt_dttm IS NOT NULL)"""


def _build_flow_ctes(messages: str, dedup_order: str) -> str:
    """Build the ``clock``, ``observations`` and ``flows`` CTEs over the ``messages`` relation.

    ``dedup_order`` selects which duplicate to keep: ASC for the earliest arrival, DESC for the latest.
    """
    return f"""
steps AS (
    SELECT crt_dttm, count(*) AS message_cnt, count(stt_id) > 0 AS has_station,
           date_diff('second', lag(crt_dttm) OVER (ORDER BY crt_dttm), crt_dttm) AS step_s
    FROM {messages} GROUP BY crt_dttm
),
numbered AS (
    SELECT *, sum(coalesce(step_s > 600, true)::INT) OVER (ORDER BY crt_dttm)::BIGINT AS session_id FROM steps
),
clock AS (
    SELECT *, min(crt_dttm) FILTER (has_station) OVER (PARTITION BY session_id) AS warm_up_dttm,
           max(crt_dttm) OVER (PARTITION BY session_id) AS session_end_dttm
    FROM numbered
),
observations AS (
    SELECT m.*, session_id, warm_up_dttm, session_end_dttm,
           count(*) OVER (PARTITION BY stt_id, crt_dttm) AS copy_cnt
    FROM {messages} m JOIN clock USING (crt_dttm)
    WHERE stt_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stt_id, crt_dttm
        ORDER BY msg_ts {dedup_order}, msg_partition {dedup_order}, msg_offset {dedup_order}) = 1
),
falls AS (
    SELECT *, last_value(tot_prk_cnt::BIGINT IGNORE NULLS) OVER (
                  PARTITION BY stt_id, session_id ORDER BY crt_dttm
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - tot_prk_cnt AS fall
    FROM observations
),
flows AS (
    SELECT stt_id, stt_nm,
           least(greatest(fall, 0), 2147483647)::INT AS rent_cnt,
           least(greatest(-fall, 0), 2147483647)::INT AS return_cnt,
           tot_prk_cnt AS lst_prk_cnt, stt_lttd, stt_lgtd, crt_dttm,
           strftime(crt_dttm, '%Y%m%d') AS ymd, strftime(crt_dttm, '%H') AS hh
    FROM falls WHERE crt_dttm > warm_up_dttm
)"""


def build_stream_ctes(messages: str, lateness_s: int = 0) -> str:
    """Build the ``arrivals`` CTE and apply `_build_flow_ctes` to the on-time messages.

    Deduplication keeps the earliest arrival.
    """
    return f"""
arrivals AS (
    SELECT *, max(crt_dttm) OVER (ORDER BY msg_ts, msg_partition, msg_offset) AS clock_dttm FROM {messages}
),
on_time AS (
    SELECT * FROM arrivals WHERE crt_dttm + INTERVAL {lateness_s} SECONDS >= clock_dttm
),{_build_flow_ctes("on_time", "ASC")}"""


BACKFILL_CTES = f"{DECODED_CTES},{_build_flow_ctes('decoded', 'DESC')}"

STREAM_CTES = f"{DECODED_CTES},{build_stream_ctes('decoded')}"

READINGS_CTE = f"""
readings AS (
    SELECT *, count(*) OVER (PARTITION BY stt_id, crt_dttm) AS copy_cnt, {day_type("crt_dttm")} AS day_type
    FROM rent_history
    QUALIFY row_number() OVER (
        PARTITION BY stt_id, crt_dttm
        ORDER BY lst_prk_cnt DESC NULLS LAST, rent_cnt DESC, return_cnt DESC,
                 stt_nm DESC NULLS LAST, stt_lttd DESC NULLS LAST, stt_lgtd DESC NULLS LAST) = 1
),
counted AS (
    SELECT *,
           lag(lst_prk_cnt) OVER in_time AS prev_prk_cnt,
           date_diff('second', lag(crt_dttm) OVER in_time, crt_dttm) AS since_s,
           lead(crt_dttm) OVER in_time AS next_dttm,
           lead(rent_cnt) OVER in_time AS next_rent_cnt,
           date_diff('second', crt_dttm, lead(crt_dttm) OVER in_time) AS until_s
    FROM readings WHERE lst_prk_cnt IS NOT NULL
    WINDOW in_time AS (PARTITION BY stt_id ORDER BY crt_dttm)
)"""

POSITIONS_CTE = f"""
positions AS (
    SELECT stt_id, try_cast(stt_lttd AS DOUBLE) AS lttd, try_cast(stt_lgtd AS DOUBLE) AS lgtd
    FROM rent_history WHERE {VALID_COORDINATES}
    QUALIFY row_number() OVER (PARTITION BY stt_id ORDER BY crt_dttm DESC, lttd DESC, lgtd DESC) = 1
)"""

MEANS_CTE = """
means AS (
    SELECT *, CASE WHEN total_data_cnt > 0 THEN sum_prk_cnt / total_data_cnt END AS expected_prk_cnt
    FROM prior_hourly_stats
)"""

REQUESTS_CTE = f"""
requests AS (
    SELECT request_id, stt_id, target_dttm, req_lttd AS lttd, req_lgtd AS lgtd,
           strftime(target_dttm, '%H') AS hh,
           CASE WHEN target_dttm IS NOT NULL THEN {day_type("target_dttm")} END AS day_type
    FROM forecast_requests
)"""


def build_upload_ctes(data_set: str) -> str:
    """Build CTEs that parse a dataset's CSV uploads into ``records`` with ``file_id`` and a ``fields`` list."""
    return rf"""
lines AS (
    SELECT file_id,
           unnest(regexp_extract_all(regexp_replace(file_text, '^[^\n]*', ''), '([^"\r\n]|"[^"]*")+')) AS line
    FROM csv_uploads WHERE data_set = '{data_set}'
),
records AS (
    SELECT file_id,
           [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
    FROM lines
)"""
