old_supplier AS (FROM po_supplier),
old_order AS (FROM po_order),
old_line AS (FROM po_line),
old_invoice AS (FROM po_invoice),
old_invoice_line AS (FROM po_invoice_line)
