WITH
-- include analytics/sql/billed_orders.sql
SELECT later.invoice_line_id, supplier_id, invoice_amount, count(*) AS earlier_twins,
    first(twin.invoice_line_id ORDER BY twin.invoice_date, twin.invoice_line_id) AS first_twin_id
FROM billed later JOIN billed twin USING (supplier_id, order_line_description, invoice_amount)
WHERE invoice_amount > 0 AND twin.invoice_reference <> later.invoice_reference
    AND later.invoice_date - twin.invoice_date <= 30
    AND (twin.invoice_date, twin.invoice_line_id) < (later.invoice_date, later.invoice_line_id)
GROUP BY ALL
