SELECT invoice_line_id, order_id, order_line_number, invoice_reference, invoice_amount,
    row_number() OVER so_far AS instalment_no,
    (sum(invoice_amount) OVER so_far)::DECIMAL(28, 2) AS billed_to_date,
    (order_line_amount - sum(invoice_amount) OVER so_far)::DECIMAL(28, 2) AS remaining
FROM po_invoice_line JOIN po_invoice USING (invoice_id) JOIN po_line USING (order_line_id)
WINDOW purchase AS (PARTITION BY order_id, order_line_number, order_line_description, order_line_amount),
    so_far AS (purchase ORDER BY invoice_date, invoice_line_id)
QUALIFY min(invoice_reference) OVER purchase < max(invoice_reference) OVER purchase
