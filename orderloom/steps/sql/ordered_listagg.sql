SELECT order_id, string_agg(invoice_reference, '|' ORDER BY invoice_reference) AS invoice_references
FROM po_line JOIN po_invoice_line USING (order_line_id) JOIN po_invoice USING (invoice_id) GROUP BY order_id
