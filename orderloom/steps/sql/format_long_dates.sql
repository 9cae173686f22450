SELECT order_id, order_date, rpad(monthname(order_date), 9, ' ') || strftime(order_date, ' %d, %Y') AS shown
FROM po_order
