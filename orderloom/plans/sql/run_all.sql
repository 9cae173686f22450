WITH
-- include plans/sql/main_load.sql
FROM (
    WITH po_supplier AS (FROM loaded_supplier), po_order AS (FROM loaded_order), po_line AS (FROM loaded_line),
        po_invoice AS (FROM loaded_invoice), po_invoice_line AS (FROM loaded_invoice_line)
    SELECT 'order_invoice_summary' AS report, * FROM (
-- include reports/sql/export_order_invoice_summary.sql
    )
    UNION ALL SELECT 'second_highest_order', * FROM (
-- include reports/sql/export_second_highest_order.sql
    )
    UNION ALL SELECT 'supplier_order_info', * FROM (
-- include reports/sql/export_supplier_order_info.sql
    )
)
