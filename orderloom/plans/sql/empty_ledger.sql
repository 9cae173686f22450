old_supplier AS (FROM po_supplier LIMIT 0),
old_order AS (FROM po_order LIMIT 0),
old_line AS (FROM po_line LIMIT 0),
old_invoice AS (FROM po_invoice LIMIT 0),
old_invoice_line AS (FROM po_invoice_line LIMIT 0)
