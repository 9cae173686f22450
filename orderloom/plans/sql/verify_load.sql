WITH
-- include plans/sql/main_load.sql
,
line_match AS (
    SELECT f.*, order_line_id, f.order_status IS DISTINCT FROM nullif(order_line_status, '') AS status_differs
    FROM typed_feed f JOIN loaded_order o ON o.order_ref = parent_ref
    JOIN loaded_line l ON l.order_id = o.order_id AND order_line_number = line_number
        AND order_line_description = f.order_description AND l.order_line_amount = amount
),
compared AS (
    SELECT src_seq, ordered_on IS DISTINCT FROM o.order_date AS d1, h.name IS DISTINCT FROM nullif(s.name, '') AS d2,
        total IS DISTINCT FROM o.order_total_amount AS d3,
        h.order_description IS DISTINCT FROM nullif(o.order_description, '') AS d4,
        order_status IS DISTINCT FROM nullif(status, '') AS d5
    FROM header h JOIN loaded_order o USING (order_ref) LEFT JOIN loaded_supplier s USING (supplier_id)
    UNION ALL BY NAME SELECT src_seq, status_differs AS d5 FROM line_match WHERE kind = 'uninvoiced'
    UNION ALL BY NAME
    SELECT src_seq, status_differs AS d5, invoiced_on IS DISTINCT FROM i.invoice_date AS d6,
        f.invoice_status IS DISTINCT FROM nullif(i.invoice_status, '') AS d7,
        f.invoice_hold_reason IS DISTINCT FROM nullif(i.invoice_hold_reason, '') AS d8,
        billed IS DISTINCT FROM b.invoice_amount AS d9,
        f.invoice_description IS DISTINCT FROM nullif(b.invoice_description, '') AS d10
    FROM line_match f JOIN loaded_invoice_line b USING (order_line_id)
    JOIN loaded_invoice i USING (invoice_id, invoice_reference)
),
judged AS (
    SELECT src_seq, count(*) AS matches, nullif(concat_ws(',',
        if(max(d1), 'order_date', NULL), if(max(d2), 'supplier_name', NULL), if(max(d3), 'order_total_amount', NULL),
        if(max(d4), 'order_description', NULL), if(max(d5), 'order_status', NULL), if(max(d6), 'invoice_date', NULL),
        if(max(d7), 'invoice_status', NULL), if(max(d8), 'invoice_hold_reason', NULL),
        if(max(d9), 'invoice_amount', NULL), if(max(d10), 'invoice_description', NULL)), '') AS differing_columns
    FROM compared GROUP BY src_seq
)
SELECT src_seq,
    CASE WHEN kind = 'ignored' THEN 'ignored' WHEN matches IS NULL THEN 'absent'
        WHEN differing_columns IS NULL THEN 'equal' ELSE 'differs' END AS verdict,
    coalesce(matches, 0) AS match_count, differing_columns
FROM typed_feed LEFT JOIN judged USING (src_seq)
