WITH
-- include plans/sql/main_feed.sql
SELECT * EXCLUDE (sent_at), sent_at FROM blank_feed
WHERE sent_at IS NULL OR src_seq IN (SELECT first_seq
    FROM (SELECT * EXCLUDE (src_seq), min(src_seq) AS first_seq FROM blank_feed GROUP BY ALL))
