WITH
-- include plans/sql/main_feed.sql
,
old_supplier AS (FROM po_supplier),
old_order AS (FROM po_order),
old_line AS (FROM po_line LIMIT 0),
old_invoice AS (FROM po_invoice LIMIT 0),
old_invoice_line AS (FROM po_invoice_line LIMIT 0),
-- include plans/sql/strict_load.sql
SELECT n.order_id, o.order_id AS stored_id, n.* EXCLUDE (order_id, supplier_id), s.name AS supplier_name
FROM loaded_order n
LEFT JOIN old_order o ON o.order_id = n.order_id
LEFT JOIN loaded_supplier s ON s.supplier_id = n.supplier_id
