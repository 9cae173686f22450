WITH
-- include reports/sql/phone_display.sql
SELECT supplier_id, contact_number_1, shown FROM po_supplier LEFT JOIN phone ON stored = contact_number_1
