SELECT * FROM po_feed WHERE order_ref <> '' AND order_ref NOT LIKE '%-%'
