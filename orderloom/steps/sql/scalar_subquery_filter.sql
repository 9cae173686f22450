SELECT * FROM po_order QUALIFY dense_rank() OVER (ORDER BY order_total_amount DESC) = 2
