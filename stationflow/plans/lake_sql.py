"""DuckDB reference queries for the plans in `stationflow.plans.lake`."""

from stationflow.plans.shared_sql import READINGS_CTE, BACKFILL_CTES
from stationflow.plans.streams_sql import STREAM_RENT_RETURN

RENT_RETURN_BACKFILL = f"WITH {BACKFILL_CTES} SELECT * FROM flows"

LATE_DATA_REPAIR = f"""
WITH stored AS ({STREAM_RENT_RETURN}),
changed AS (SELECT * FROM ({RENT_RETURN_BACKFILL}) EXCEPT SELECT * FROM stored)
SELECT stt_id, crt_dttm, if(stored.ymd IS NULL, 'insert', 'update') AS change_type,
       stored.rent_cnt AS old_rent_cnt, stored.return_cnt AS old_return_cnt,
       stored.lst_prk_cnt AS old_prk_cnt,
       changed.rent_cnt AS new_rent_cnt, changed.return_cnt AS new_return_cnt,
       changed.lst_prk_cnt AS new_prk_cnt
FROM changed LEFT JOIN stored USING (stt_id, crt_dttm)
"""

DEDUP_RENT_HISTORY = f"WITH {READINGS_CTE} SELECT * EXCLUDE (day_type) FROM readings"

FLOW_CONSISTENCY_AUDIT = f"""
WITH {READINGS_CTE}
SELECT stt_id, crt_dttm, prev_prk_cnt, lst_prk_cnt, rent_cnt, return_cnt,
       greatest(prev_prk_cnt::BIGINT - lst_prk_cnt, 0) AS expected_rent_cnt,
       greatest(lst_prk_cnt::BIGINT - prev_prk_cnt, 0) AS expected_return_cnt
FROM counted
WHERE since_s <= 600 AND (rent_cnt <> expected_rent_cnt OR return_cnt <> expected_return_cnt)
"""
