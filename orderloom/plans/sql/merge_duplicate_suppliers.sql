WITH keyed AS (SELECT supplier_id, regexp_replace(upper(name), '[^\pL\pN]', '', 'g') AS match_key FROM po_supplier),
redirect AS (
    SELECT supplier_id, if(match_key = '', supplier_id, min(supplier_id) OVER (PARTITION BY match_key)) AS survivor
    FROM keyed
)
SELECT survivor AS supplier_id, s.name, count(DISTINCT r.supplier_id) - 1 AS merged_count,
    count(order_id) AS order_count,
    coalesce(sum(order_total_amount), 0)::DECIMAL(28, 2) AS order_total
FROM redirect r JOIN po_supplier s ON s.supplier_id = survivor LEFT JOIN po_order o ON o.supplier_id = r.supplier_id
GROUP BY survivor, s.name
