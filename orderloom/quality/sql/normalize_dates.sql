WITH
-- include plans/sql/both_feeds.sql
SELECT feed, src_seq, ordered_on AS order_date, invoiced_on AS invoice_date FROM typed_feed
