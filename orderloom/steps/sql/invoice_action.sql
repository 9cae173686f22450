SELECT order_line_id, invoice_id, invoice_status,
    CASE WHEN invoice_status IS NULL THEN 'To verify' WHEN invoice_status = 'Pending' THEN 'To follow up' ELSE 'OK' END
        AS shown
FROM po_line LEFT JOIN po_invoice_line USING (order_line_id) LEFT JOIN po_invoice USING (invoice_id)
