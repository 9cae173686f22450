SELECT supplier_id, name,
    max(order_date) FILTER (order_date < DATE '2022-01-01') AS last_order_date,
    min(order_date) FILTER (order_date > DATE '2022-08-31') AS next_order_date,
    count(*) FILTER (status = 'Open') AS open_orders
FROM po_supplier LEFT JOIN po_order USING (supplier_id)
GROUP BY supplier_id, name
HAVING count(*) FILTER (order_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31') = 0
