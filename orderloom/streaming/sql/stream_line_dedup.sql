WITH
-- include plans/sql/main_feed.sql
SELECT src_seq, parent_ref, line_number, order_description, amount AS order_line_amount, invoice_reference
FROM feed_line
WHERE src_seq = first_seq AND parent_ref IS NOT NULL AND line_number IS NOT NULL AND order_description IS NOT NULL
    AND amount IS NOT NULL
