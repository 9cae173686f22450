WITH centre AS (
    SELECT order_line_description, list_sort(list(order_line_amount))[(count(*) + 1) // 2] AS median_amount
    FROM po_line GROUP BY 1 HAVING count(*) >= 5
),
measured AS (
    SELECT *, abs(order_line_amount::DECIMAL(19, 2) - median_amount) AS distance
    FROM po_line JOIN centre USING (order_line_description)
),
spread AS (
    SELECT order_line_description, list_sort(list(distance))[(count(*) + 1) // 2] AS deviation FROM measured GROUP BY 1
)
SELECT order_line_id, order_line_description, order_line_amount, median_amount,
    deviation::DECIMAL(18, 2) AS median_deviation
FROM measured JOIN spread USING (order_line_description)
WHERE deviation > 0 AND distance > 10 * deviation
