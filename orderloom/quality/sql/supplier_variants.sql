WITH
-- include plans/sql/main_feed.sql
SELECT supplier_name, supp_contact_name, supp_address, supp_contact_number, supp_email,
    count(*) AS header_count, max(src_seq) AS last_seq,
    coalesce(name IN (SELECT name FROM po_supplier), false) AS known,
    name IS NOT NULL AND max(src_seq) = max(max(src_seq)) OVER (PARTITION BY name) AS wins
FROM header GROUP BY name, supplier_name, supp_contact_name, supp_address, supp_contact_number, supp_email
