WITH
-- include reports/sql/summary_lines.sql
SELECT order_line_id, invoice_line_id, line_text FROM summary_line
