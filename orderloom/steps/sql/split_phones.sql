WITH
-- include plans/sql/main_feed.sql
SELECT src_seq, po_feed.supp_contact_number, contact_number_1, contact_number_2
FROM po_feed JOIN typed_feed USING (src_seq)
