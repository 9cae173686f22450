WITH
-- include reports/sql/order_details.sql
SELECT try_cast(regexp_extract(order_ref[3:], '^\d{1,18}$') AS BIGINT) AS order_number,
    order_date, supplier_name, order_total_amount, order_status,
    string_agg(invoice_reference, '|' ORDER BY invoice_reference) AS invoice_references
FROM order_detail JOIN order_invoice USING (order_id)
WHERE total_rank = 2 AND name IS NOT NULL
GROUP BY order_ref, order_date, name, supplier_name, order_total_amount, order_status
