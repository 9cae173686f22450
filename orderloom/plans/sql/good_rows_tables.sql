-- After good_rows_load, defines kept_row: the rows of all five tables, told apart by their part.
kept_order AS (
    FROM old_order
    UNION ALL SELECT (SELECT orders FROM id_floor) + step, order_ref, ordered_on, total, order_description,
        order_status, supplier_id
    FROM inserted_order JOIN id_offset USING (src_seq)
),
new_line AS (
    SELECT l.*, order_id, (SELECT lines FROM id_floor) + step AS order_line_id,
        (SELECT invoices FROM id_floor) + step AS invoice_id,
        (SELECT invoice_lines FROM id_floor) + step AS invoice_line_id
    FROM inserted_line l JOIN id_offset USING (src_seq) JOIN kept_order o ON o.order_ref = l.parent_ref
),
kept_row AS (
    SELECT 'supplier' AS part, * FROM merged_supplier
    UNION ALL BY NAME SELECT 'order' AS part, * FROM kept_order
    UNION ALL BY NAME SELECT 'line' AS part, * FROM (
        FROM old_line
        UNION ALL SELECT order_line_id, order_id, order_description, line_number, order_status, amount FROM new_line)
    UNION ALL BY NAME SELECT 'invoice' AS part, * FROM (
        FROM old_invoice
        UNION ALL SELECT invoice_id, invoice_reference, invoiced_on, invoice_status, invoice_hold_reason
        FROM new_line WHERE kind = 'invoiced')
    UNION ALL BY NAME SELECT 'invoice_line' AS part, * FROM (
        FROM old_invoice_line
        UNION ALL SELECT invoice_line_id, invoice_id, billed, invoice_description, order_line_id
        FROM new_line WHERE kind = 'invoiced')
)
