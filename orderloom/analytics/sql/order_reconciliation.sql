WITH purchase AS (
    SELECT DISTINCT order_id, order_line_number, order_line_description, order_line_amount FROM po_line
    WHERE order_line_status <> 'Cancelled'
),
ordered AS (SELECT order_id, sum(order_line_amount) AS ordered FROM purchase GROUP BY 1),
invoiced AS (
    SELECT order_id, sum(invoice_amount) AS invoiced, sum(invoice_amount) FILTER (invoice_status = 'Paid') AS paid
    FROM po_line JOIN po_invoice_line USING (order_line_id) LEFT JOIN po_invoice USING (invoice_id) GROUP BY 1
)
SELECT order_id, order_total_amount AS order_total, coalesce(ordered, 0)::DECIMAL(28, 2) AS line_total,
    coalesce(invoiced, 0)::DECIMAL(28, 2) AS invoiced_total, coalesce(paid, 0)::DECIMAL(28, 2) AS paid_total,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM po_line) THEN 'no_lines'
        WHEN invoiced_total > order_total THEN 'over_invoiced'
        WHEN line_total <> order_total THEN 'lines_differ'
        WHEN invoiced_total < order_total THEN 'under_invoiced'
        ELSE 'matched'
    END AS verdict
FROM po_order LEFT JOIN ordered USING (order_id) LEFT JOIN invoiced USING (order_id)
