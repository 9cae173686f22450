WITH
-- include analytics/sql/billed_orders.sql
, event AS (
    SELECT supplier_id, order_date AS activity_date, order_total_amount AS plus, 0 AS minus FROM po_order
    UNION ALL SELECT supplier_id, invoice_date, 0, invoice_amount FROM billed
)
SELECT supplier_id, activity_date, sum(plus)::DECIMAL(28, 2) AS ordered, sum(minus)::DECIMAL(28, 2) AS invoiced,
    (sum(sum(plus) - sum(minus)) OVER (PARTITION BY supplier_id ORDER BY activity_date))::DECIMAL(28, 2) AS open_balance
FROM event GROUP BY supplier_id, activity_date
