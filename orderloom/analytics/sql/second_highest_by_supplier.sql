SELECT order_id, supplier_id, year(order_date)::INTEGER AS order_year, order_ref, order_total_amount,
    max(order_total_amount) OVER by_total AS highest_total
FROM po_order
WINDOW by_total AS (PARTITION BY supplier_id, year(order_date) ORDER BY order_total_amount DESC)
QUALIFY dense_rank() OVER by_total = 2
