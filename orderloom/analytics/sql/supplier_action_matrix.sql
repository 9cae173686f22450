WITH urgency AS (
    SELECT order_id, max(CASE WHEN invoice_status = 'Pending' THEN 2 WHEN invoice_status IS NULL THEN 1
        ELSE 0 END) AS level
    FROM po_line LEFT JOIN po_invoice_line USING (order_line_id) LEFT JOIN po_invoice USING (invoice_id) GROUP BY 1
)
SELECT supplier_id, name, count(*) FILTER (level = 2) AS orders_to_follow_up,
    count(*) FILTER (level = 1) AS orders_to_verify,
    count(*) FILTER (level = 0) AS orders_ok
FROM urgency JOIN po_order USING (order_id) JOIN po_supplier USING (supplier_id)
GROUP BY ALL
