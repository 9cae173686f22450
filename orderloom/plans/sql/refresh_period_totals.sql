WITH
-- include plans/sql/main_load.sql
SELECT *, period IN (SELECT date_trunc('month', order_date)::DATE
    FROM loaded_order ANTI JOIN old_order USING (order_id)) AS refreshed
FROM (
    SELECT date_trunc('month', order_date)::DATE AS period, name AS supplier_name,
        count(*) AS order_count, sum(order_total_amount)::DECIMAL(28, 2) AS order_total
    FROM loaded_order JOIN loaded_supplier USING (supplier_id)
    GROUP BY ALL
)
