WITH
-- include plans/sql/both_feeds.sql
SELECT feed, src_seq, kind, parent_ref, line_number,
    try_cast(regexp_extract(parent_ref[3:], '^\d{1,18}$') AS BIGINT) AS order_number
FROM typed_feed
