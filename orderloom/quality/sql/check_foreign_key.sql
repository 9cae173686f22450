SELECT 'po_order' AS table_name, order_id AS row_id, 'supplier_id' AS column_name, supplier_id AS missing_id
FROM po_order ANTI JOIN po_supplier USING (supplier_id)
UNION ALL SELECT 'po_line', order_line_id, 'order_id', order_id FROM po_line ANTI JOIN po_order USING (order_id)
UNION ALL SELECT 'po_invoice_line', invoice_line_id, 'invoice_id', invoice_id
FROM po_invoice_line ANTI JOIN po_invoice USING (invoice_id)
UNION ALL SELECT 'po_invoice_line', invoice_line_id, 'order_line_id', order_line_id
FROM po_invoice_line ANTI JOIN po_line USING (order_line_id)
UNION ALL SELECT 'invoice_line_entry', entry_seq, 'invoice_id', invoice_id
FROM invoice_line_entry ANTI JOIN po_invoice USING (invoice_id) WHERE invoice_id IS NOT NULL
UNION ALL SELECT 'invoice_line_entry', entry_seq, 'order_line_id', order_line_id
FROM invoice_line_entry ANTI JOIN po_line USING (order_line_id) WHERE order_line_id IS NOT NULL
