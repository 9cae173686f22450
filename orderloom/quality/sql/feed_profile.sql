WITH classed AS (
    SELECT CASE WHEN coalesce(order_ref, '') = '' THEN 'ignored' WHEN contains(order_ref, '-') THEN 'line'
        ELSE 'header' END AS kind,
        * EXCLUDE (src_seq, sent_at)
    FROM po_feed
)
SELECT kind, column_name, count(*) AS row_count, count(*) - count(entry) AS null_count,
    count(*) FILTER (entry = '') AS empty_count,
    count(DISTINCT nullif(entry, '')) AS distinct_count, count(*) FILTER (entry <> trim(entry, ' ')) AS padded_count,
    max(strlen(entry))::INTEGER AS max_bytes
FROM classed UNPIVOT INCLUDE NULLS (entry FOR column_name IN (COLUMNS(* EXCLUDE (kind))))
GROUP BY ALL
