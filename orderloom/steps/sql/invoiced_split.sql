SELECT src_seq, invoice_reference, if(invoice_reference <> '', 'invoiced', 'uninvoiced') AS kind
FROM po_feed WHERE contains(order_ref, '-')
