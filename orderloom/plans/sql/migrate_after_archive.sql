WITH
-- include plans/sql/main_load.sql
,
-- include plans/sql/settled_orders.sql
SELECT if(order_id IN (SELECT order_id FROM po_order), order_id, NULL) AS stored_id, order_ref,
    if(order_id IN (SELECT order_id FROM settled) AND added.n IS NULL, 'archive', 'live') AS place,
    coalesce(l.n, 0) AS line_count, coalesce(added.n, 0) AS lines_added,
    coalesce(i.total, 0)::DECIMAL(28, 2) AS invoiced_total, (SELECT message FROM outcome) AS message
FROM loaded_order
LEFT JOIN (SELECT order_id, count(*) AS n FROM loaded_line GROUP BY 1) l USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n FROM added_line GROUP BY 1) added USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(invoice_amount) AS total FROM loaded_invoice_line JOIN loaded_line USING (order_line_id)
    GROUP BY 1
) i USING (order_id)
