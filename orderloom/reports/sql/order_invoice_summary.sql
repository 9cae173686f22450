WITH
-- include reports/sql/summary_rows.sql
SELECT * EXCLUDE (order_date, order_line_id, invoice_line_id) FROM summary_row
ORDER BY order_date DESC, order_number, order_line_id, invoice_line_id
