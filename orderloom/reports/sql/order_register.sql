WITH
-- include reports/sql/order_details.sql
SELECT order_id, total_rank, order_date, supplier_name, order_total_amount, order_status,
    string_agg(invoice_reference, '|' ORDER BY invoice_reference) AS invoice_references
FROM order_detail LEFT JOIN order_invoice USING (order_id)
GROUP BY ALL
