-- The stored orders that belong in the archive.
pending AS (
    FROM po_line JOIN po_invoice_line USING (order_line_id) JOIN po_invoice USING (invoice_id)
    WHERE invoice_status = 'Pending'
),
settled AS (FROM po_order ANTI JOIN pending USING (order_id) WHERE order_date < '2022-01-01' AND status = 'Closed')
