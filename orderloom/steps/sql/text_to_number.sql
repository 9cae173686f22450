WITH
-- include plans/sql/main_feed.sql
SELECT src_seq, po_feed.supp_contact_number,
    try_cast(regexp_extract(contact_number_1, '^\d{1,18}$') AS BIGINT) AS number_1,
    try_cast(regexp_extract(contact_number_2, '^\d{1,18}$') AS BIGINT) AS number_2
FROM po_feed JOIN typed_feed USING (src_seq)
