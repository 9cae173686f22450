SELECT d.order_date, count(*) AS order_count, count(DISTINCT supplier_id) AS active_suppliers
FROM (SELECT DISTINCT order_date FROM po_order) d
JOIN po_order o ON o.order_date BETWEEN d.order_date - 89 AND d.order_date
GROUP BY d.order_date
