WITH RECURSIVE
-- include analytics/sql/billed_orders.sql
, charge AS MATERIALIZED (
    SELECT order_id, invoice_line_id, invoice_amount,
        row_number() OVER (PARTITION BY order_id ORDER BY invoice_date, invoice_line_id) AS turn
    FROM billed
),
decision(order_id, turn, approved, budget_left) AS (
    SELECT order_id, 0::BIGINT, true, order_total_amount::DECIMAL(28, 2) FROM po_order
    UNION ALL
    SELECT c.order_id, c.turn, invoice_amount <= greatest(budget_left, 0) AS fits,
        budget_left - if(fits, invoice_amount, 0)
    FROM decision d JOIN charge c ON c.order_id = d.order_id AND c.turn = d.turn + 1
)
SELECT invoice_line_id, order_id, invoice_amount, approved, budget_left FROM charge JOIN decision USING (order_id, turn)
