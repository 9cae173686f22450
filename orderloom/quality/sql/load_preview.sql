WITH
-- include plans/sql/main_load.sql
, matched AS (
    SELECT src_seq, order_ref IN (SELECT order_ref FROM po_order) AS is_stored,
        min(src_seq) OVER (PARTITION BY order_ref) AS earliest FROM header
    UNION ALL SELECT src_seq, src_seq IN (FROM stored_feed_line), first_seq FROM feed_line
)
SELECT src_seq,
    CASE WHEN kind = 'ignored' THEN 'ignored' WHEN is_stored THEN 'stored' WHEN earliest < src_seq THEN 'repeat'
        ELSE 'new' END AS verdict,
    if(verdict = 'repeat', earliest, NULL) AS first_seq
FROM typed_feed LEFT JOIN matched USING (src_seq)
