SELECT * FROM po_order ORDER BY order_date DESC, order_id
