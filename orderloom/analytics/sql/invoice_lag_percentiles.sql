WITH
-- include analytics/sql/billed_orders.sql
, bill AS (
    SELECT supplier_id, min(invoice_date - order_date) AS days FROM billed
    GROUP BY supplier_id, order_id, invoice_reference
)
SELECT supplier_id, count(*) AS bill_count, count(*) FILTER (days < 0) AS early_count, avg(days) AS mean_lag,
    quantile_cont(days, 0.5)::DECIMAL(12, 1) AS median_lag, quantile_cont(days, 0.9)::DECIMAL(12, 1) AS p90_lag
FROM bill GROUP BY supplier_id
