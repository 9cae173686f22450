SELECT invoice_line_id, (SELECT count(*) FROM po_invoice_line s
    WHERE s.invoice_line_id = e.invoice_line_id) AS stored_rows,
    entry_rows, first_entry_seq
FROM (SELECT invoice_line_id, count(*) AS entry_rows, min(entry_seq) AS first_entry_seq FROM invoice_line_entry
    GROUP BY 1) e
WHERE invoice_line_id IS NOT NULL
    AND (entry_rows > 1 OR invoice_line_id IN (SELECT invoice_line_id FROM po_invoice_line))
