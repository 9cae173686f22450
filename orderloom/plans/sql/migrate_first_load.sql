WITH
-- include plans/sql/main_feed.sql
,
-- include plans/sql/empty_ledger.sql
,
-- include plans/sql/strict_load.sql
SELECT name,
    coalesce(o.n, 0) AS order_count, coalesce(o.total, 0)::DECIMAL(28, 2) AS order_total,
    coalesce(l.n, 0) AS line_count, coalesce(l.total, 0)::DECIMAL(28, 2) AS line_total,
    coalesce(i.n, 0) AS invoice_count, coalesce(i.total, 0)::DECIMAL(28, 2) AS invoice_total
FROM loaded_supplier
LEFT JOIN (SELECT supplier_id, count(*) AS n, sum(order_total_amount) AS total FROM loaded_order
    GROUP BY 1) o USING (supplier_id)
LEFT JOIN (
    SELECT supplier_id, count(*) AS n, sum(order_line_amount) AS total
    FROM loaded_line JOIN loaded_order USING (order_id) GROUP BY 1
) l USING (supplier_id)
LEFT JOIN (
    SELECT supplier_id, count(*) AS n, sum(invoice_amount) AS total
    FROM loaded_invoice_line JOIN loaded_line USING (order_line_id) JOIN loaded_order USING (order_id) GROUP BY 1
) i USING (supplier_id)
