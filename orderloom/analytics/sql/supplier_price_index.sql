WITH RECURSIVE priced AS MATERIALIZED (
    SELECT supplier_id, order_line_description AS goods, ln(order_line_amount) AS y
    FROM po_line JOIN po_order USING (order_id) WHERE order_line_amount > 0
),
fit(iteration, supplier_id, line_count, effect) AS (
    SELECT 0, supplier_id, count(*), 0::DOUBLE FROM priced GROUP BY supplier_id
    UNION ALL
    SELECT iteration + 1, supplier_id, line_count, sum(y - goods_effect) / (line_count + 1)
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY goods) AS goods_effect FROM priced JOIN fit USING (supplier_id)
        WHERE iteration < 10)
    GROUP BY iteration, supplier_id, line_count
)
SELECT supplier_id, line_count, exp(effect) AS price_index FROM fit WHERE iteration = 10
