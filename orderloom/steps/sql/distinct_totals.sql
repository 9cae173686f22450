SELECT order_total_amount FROM po_order GROUP BY ALL
