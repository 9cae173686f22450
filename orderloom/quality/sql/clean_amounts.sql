WITH
-- include plans/sql/both_feeds.sql
SELECT feed, src_seq, total AS order_total_amount, amount AS order_line_amount, billed AS invoice_amount FROM typed_feed
