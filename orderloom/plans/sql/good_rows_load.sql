-- The load of typed_feed's good rows: what becomes of every header and line.
checked_header AS (
    SELECT h.*, supplier_id,
        CASE
            WHEN src_seq IN (SELECT src_seq FROM supplier_problem) THEN 'bad_supplier'
            WHEN src_seq IN (SELECT src_seq FROM row_problem) OR supplier_id IS NULL THEN 'bad_order'
        END AS refusal
    FROM header h
    LEFT JOIN (SELECT name, min(supplier_id) AS supplier_id FROM merged_supplier GROUP BY name
        HAVING count(*) = 1) USING (name)
),
inserted_order AS (
    FROM checked_header ANTI JOIN old_order USING (order_ref)
    WHERE refusal IS NULL QUALIFY src_seq = min(src_seq) OVER (PARTITION BY order_ref)
),
usable_order AS (
    SELECT order_ref, true AS is_new, supplier_id, total FROM inserted_order
    UNION ALL
    SELECT order_ref, false, supplier_id, order_total_amount FROM old_order
    QUALIFY count(*) OVER (PARTITION BY order_ref) = 1
),
good_line AS (
    FROM typed_feed ANTI JOIN row_problem USING (src_seq)
    WHERE line_number IS NOT NULL AND parent_ref IN (SELECT order_ref FROM usable_order)
),
inserted_line AS (
    FROM (
        FROM good_line
        QUALIFY src_seq = if(kind = 'uninvoiced',
            min(src_seq) OVER (PARTITION BY parent_ref, line_number, order_description, amount),
            min(src_seq) OVER (PARTITION BY parent_ref, line_number, order_description, amount, invoice_reference))
    ) ANTI JOIN stored_feed_line USING (src_seq)
)
