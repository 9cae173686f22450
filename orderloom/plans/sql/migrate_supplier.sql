WITH
-- include plans/sql/main_feed.sql
,
old_supplier AS (FROM po_supplier),
old_order AS (FROM po_order LIMIT 0),
old_line AS (FROM po_line LIMIT 0),
old_invoice AS (FROM po_invoice LIMIT 0),
old_invoice_line AS (FROM po_invoice_line LIMIT 0),
-- include plans/sql/strict_load.sql
SELECT s.supplier_id, o.supplier_id AS stored_id, s.* EXCLUDE (supplier_id)
FROM loaded_supplier s LEFT JOIN old_supplier o ON o.supplier_id = s.supplier_id
