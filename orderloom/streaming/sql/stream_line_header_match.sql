WITH
-- include plans/sql/main_feed.sql
SELECT l.src_seq, l.parent_ref, h.src_seq AS header_seq, h.name AS supplier_name,
    h.sent_at > l.sent_at AS header_was_late
FROM feed_line l
LEFT JOIN header h ON h.order_ref = l.parent_ref AND h.sent_at BETWEEN l.sent_at - INTERVAL 90 DAY
    AND l.sent_at + INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY l.src_seq ORDER BY h.src_seq) = 1
