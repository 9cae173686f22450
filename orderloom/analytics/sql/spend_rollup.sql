SELECT ['status', 'month', 'year', 'all'][1 + bit_count(grouping(order_year, order_month, status))] AS grain,
    order_year, order_month, status,
    count(*) AS order_count, count(DISTINCT supplier_id) AS supplier_count,
        sum(order_total_amount)::DECIMAL(28, 2) AS order_total
FROM (SELECT *, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month FROM po_order)
GROUP BY ROLLUP (order_year, order_month, status) HAVING count(*) > 0
