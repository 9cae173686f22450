WITH small AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY supplier_id, order_description ORDER BY order_date) AS gap
    FROM po_order WHERE order_total_amount > 0 AND order_total_amount < 25000
)
SELECT supplier_id, order_description, min(order_date) AS first_date, max(order_date) AS last_date,
    count(*) AS order_count,
    sum(order_total_amount)::DECIMAL(28, 2) AS order_total
FROM (SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY supplier_id,
    order_description ORDER BY order_date) AS burst FROM small)
GROUP BY supplier_id, order_description, burst HAVING order_total >= 25000
