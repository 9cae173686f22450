SELECT order_total_amount FROM po_order
GROUP BY order_total_amount QUALIFY rank() OVER (ORDER BY order_total_amount DESC) = 2
