"""The results of those `stationflow.llm.plans` that DuckDB SQL can state, window by window and for small data."""

SUBSTRING_DEDUP = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS content
    FROM words QUALIFY len(content) = 13
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
item_windows AS (
    SELECT item_id, words[place:place + 9] AS content
    FROM worded, range(1, greatest(len(words) - 9, 1) + 1) AS starts(place)
    WHERE item_id IS NOT NULL AND len(words) > 0
),
document_windows AS (
    SELECT doc_id, place, words[place:place + size - 1] AS content
    FROM worded, range(1, len(words) + 1) AS starts(place), (SELECT DISTINCT len(content) AS size FROM item_windows)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(content))) AS hit
        FROM document_windows JOIN item_windows USING (content)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""
