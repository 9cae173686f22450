WITH
-- include plans/sql/main_feed.sql
SELECT supplier_name, supp_contact_name, supp_address, supp_contact_number, supp_email,
    count(*) AS header_count, max(src_seq) AS last_seq
FROM header GROUP BY ALL
