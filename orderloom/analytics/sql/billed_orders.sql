billed AS (
    FROM po_invoice_line JOIN po_invoice USING (invoice_id) JOIN po_line USING (order_line_id)
    JOIN po_order USING (order_id)
)
