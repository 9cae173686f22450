SELECT * FROM po_feed WHERE contains(order_ref, '-')
