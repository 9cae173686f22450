SELECT order_line_id, invoice_line_id, invoice_amount, invoice_reference, invoice_status
FROM po_line LEFT JOIN po_invoice_line USING (order_line_id) LEFT JOIN po_invoice USING (invoice_id)
