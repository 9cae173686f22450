WITH monthly AS (
    SELECT supplier_id, date_trunc('month', order_date)::DATE AS period, count(*) AS order_count,
        sum(order_total_amount)::DECIMAL(28, 2) AS order_total
    FROM po_order GROUP BY ALL
)
SELECT m.*, coalesce(p.order_total, 0) AS previous_total,
    (sum(m.order_total) OVER (PARTITION BY m.supplier_id, year(m.period) ORDER BY m.period))::DECIMAL(28,
        2) AS year_to_date,
    rank() OVER (PARTITION BY m.period ORDER BY m.order_total DESC) AS month_rank
FROM monthly m LEFT JOIN monthly p ON p.supplier_id = m.supplier_id AND p.period + INTERVAL 1 MONTH = m.period
