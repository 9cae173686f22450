WITH
-- include plans/sql/main_feed.sql
SELECT src_seq, order_ref FROM header ANTI JOIN po_order USING (order_ref)
