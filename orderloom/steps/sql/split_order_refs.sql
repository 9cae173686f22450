WITH
-- include plans/sql/main_feed.sql
SELECT src_seq, po_feed.order_ref, parent_ref, line_number FROM po_feed JOIN typed_feed USING (src_seq)
