WITH
-- include plans/sql/main_feed.sql
SELECT src_seq, name, address, contact_number_1, contact_number_2, contact_person, email_address, order_ref,
    ordered_on AS order_date, total AS order_total_amount, order_description, order_status AS status
FROM header
