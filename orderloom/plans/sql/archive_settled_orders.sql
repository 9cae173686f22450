WITH
-- include plans/sql/settled_orders.sql
,
placed_line AS (SELECT *, if(order_id IN (SELECT order_id FROM settled), 'archive', 'live') AS place FROM po_line),
placed_bill AS (
    SELECT invoice_line_id, invoice_id, coalesce(place, 'live') AS place
    FROM po_invoice_line LEFT JOIN placed_line USING (order_line_id)
)
SELECT 'po_line' AS table_name, order_line_id AS row_id, place FROM placed_line
UNION ALL SELECT 'po_invoice_line', invoice_line_id, place FROM placed_bill
UNION ALL SELECT 'po_order', order_id, if(order_id IN (SELECT order_id FROM settled), 'archive', 'live') FROM po_order
UNION ALL SELECT 'po_supplier', supplier_id, if(supplier_id IN (SELECT supplier_id FROM settled), 'both', 'live')
FROM po_supplier
UNION ALL SELECT 'po_invoice', invoice_id, if(count(DISTINCT place) = 2, 'both', coalesce(min(place), 'live'))
FROM po_invoice LEFT JOIN placed_bill USING (invoice_id) GROUP BY invoice_id
