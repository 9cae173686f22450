WITH
-- include plans/sql/main_load.sql
SELECT order_ref, order_line_number, order_line_description, order_line_amount, order_line_status,
    invoice_reference, invoice_date, invoice_status, invoice_hold_reason, invoice_amount, invoice_description
FROM loaded_line ANTI JOIN old_line USING (order_line_id)
JOIN loaded_order USING (order_id)
LEFT JOIN loaded_invoice_line USING (order_line_id)
LEFT JOIN loaded_invoice USING (invoice_id)
