WITH basket AS (
    SELECT *, count(*) OVER (PARTITION BY goods) AS orders
    FROM (SELECT DISTINCT order_id, order_line_description AS goods FROM po_line WHERE order_line_status <> 'Cancelled')
),
basket_count AS (SELECT count(DISTINCT order_id) FROM basket)
SELECT a.goods AS goods_a, b.goods AS goods_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    count(*)::DOUBLE * (FROM basket_count) / (a.orders::DOUBLE * b.orders) AS lift
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.goods < b.goods
GROUP BY a.goods, b.goods, a.orders, b.orders
HAVING count(*) >= 2 AND 2000 * count(*) >= (FROM basket_count)
