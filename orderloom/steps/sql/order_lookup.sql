WITH
-- include plans/sql/main_feed.sql
SELECT src_seq, parent_ref AS order_ref, if(count(order_id) = 1, min(order_id), NULL) AS order_id,
    count(order_id) AS match_count
FROM feed_line LEFT JOIN po_order o ON o.order_ref = parent_ref GROUP BY src_seq, parent_ref
