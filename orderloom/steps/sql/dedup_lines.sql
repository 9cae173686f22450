WITH
-- include plans/sql/main_load.sql
SELECT parent_ref AS order_ref, line_number AS order_line_number, order_description AS order_line_description,
    amount AS order_line_amount, invoice_reference, src_seq, order_status AS order_line_status,
    invoiced_on AS invoice_date, invoice_status, invoice_hold_reason, billed AS invoice_amount, invoice_description
FROM feed_line ANTI JOIN stored_feed_line USING (src_seq) WHERE src_seq = first_seq
