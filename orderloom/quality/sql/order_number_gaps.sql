WITH used AS (
    SELECT DISTINCT try_cast(order_ref[3:] AS BIGINT) AS number
    FROM (SELECT order_ref FROM po_order UNION SELECT order_ref FROM po_feed)
    WHERE regexp_full_match(order_ref, 'PO\d{1,18}')
),
stretch AS (SELECT number + 1 AS gap_start, lead(number) OVER (ORDER BY number) - 1 AS gap_end FROM used)
SELECT *, gap_end - gap_start + 1 AS missing_count FROM stretch WHERE gap_start <= gap_end
