SELECT invoice_line_id, invoice_amount,
    if(abs(invoice_amount) >= 1e8, repeat('#', 14), lpad(format('{:,.2f}', invoice_amount), 14, ' ')) AS shown
FROM po_invoice_line
