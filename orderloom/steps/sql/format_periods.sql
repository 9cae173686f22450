SELECT order_id, order_date, upper(strftime(order_date, '%b-%Y')) AS shown FROM po_order
