SELECT src_seq, supplier_name, nullif(trim(supplier_name, ' '), '') AS name FROM po_feed
