WITH total AS (
    SELECT supplier_id, sum(order_total_amount)::DECIMAL(28, 2) AS order_total FROM po_order GROUP BY 1
    HAVING order_total > 0
),
ranked AS (
    SELECT *, row_number() OVER by_value AS spend_rank, sum(order_total) OVER by_value AS so_far,
        sum(order_total) OVER () AS everything
    FROM total WINDOW by_value AS (ORDER BY order_total DESC, supplier_id)
)
SELECT supplier_id, order_total, spend_rank, order_total::DOUBLE / everything::DOUBLE AS share,
    so_far::DOUBLE / everything::DOUBLE AS cumulative_share,
    CASE WHEN so_far - order_total < 0.8 * everything THEN 'A' WHEN so_far - order_total < 0.95 * everything THEN 'B'
        ELSE 'C' END AS spend_class
FROM ranked
