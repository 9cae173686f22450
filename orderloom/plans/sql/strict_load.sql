-- The three-stage load of typed_feed into the old_ tables: its problems, its message and the loaded_ tables.
-- include plans/sql/row_problems.sql
,
supplier_problem AS (SELECT src_seq, column_name, problem FROM row_problem WHERE stage = 'supplier'),
id_position AS (SELECT src_seq FROM typed_feed WHERE kind <> 'ignored'),
-- include plans/sql/id_offset.sql
,
id_floor AS (
    SELECT
        greatest(0, (SELECT max(supplier_id) FROM old_supplier), (SELECT max(supplier_id) FROM old_order)) AS suppliers,
        greatest(0, (SELECT max(order_id) FROM old_order), (SELECT max(order_id) FROM old_line)) AS orders,
        greatest(0, (SELECT max(order_line_id) FROM old_line),
            (SELECT max(order_line_id) FROM old_invoice_line)) AS lines,
        greatest(0, (SELECT max(invoice_id) FROM old_invoice),
            (SELECT max(invoice_id) FROM old_invoice_line)) AS invoices,
        greatest(0, (SELECT max(invoice_line_id) FROM old_invoice_line)) AS invoice_lines
),
sent_supplier AS (
    SELECT (SELECT suppliers FROM id_floor) + step AS supplier_id,
        name, address, contact_number_1, contact_number_2, contact_person, email_address
    FROM header JOIN id_offset USING (src_seq) ANTI JOIN supplier_problem USING (src_seq)
    QUALIFY src_seq = max(src_seq) OVER (PARTITION BY name)
),
merged_supplier AS (
    FROM old_supplier ANTI JOIN sent_supplier USING (name)
    UNION ALL SELECT o.supplier_id, s.* EXCLUDE (supplier_id)
    FROM sent_supplier s JOIN old_supplier o ON o.name = s.name
    UNION ALL FROM sent_supplier ANTI JOIN old_supplier USING (name)
),
sent_order AS (
    SELECT h.*, (SELECT orders FROM id_floor) + step AS order_id, supplier_id, coalesce(matches, 0) AS matches
    FROM first_header h JOIN id_offset USING (src_seq) ANTI JOIN old_order USING (order_ref)
    LEFT JOIN (SELECT name, min(supplier_id) AS supplier_id, count(*) AS matches FROM merged_supplier
        GROUP BY name) USING (name)
),
order_problem AS (
    SELECT src_seq, column_name, problem FROM row_problem SEMI JOIN sent_order USING (src_seq) WHERE stage = 'order'
    UNION ALL SELECT src_seq, 'supplier_name', if(matches = 0, 'unknown', 'ambiguous') FROM sent_order
    WHERE matches <> 1
),
merged_order AS (
    FROM old_order
    UNION ALL SELECT order_id, order_ref, ordered_on, total, order_description, order_status, supplier_id
    FROM sent_order
),
placed_line AS (
    SELECT l.*, step, order_id, coalesce(matches, 0) AS matches
    FROM feed_line l JOIN id_offset USING (src_seq)
    LEFT JOIN (SELECT order_ref AS parent_ref, min(order_id) AS order_id, count(*) AS matches FROM merged_order
        GROUP BY 1) USING (parent_ref)
),
sent_line AS (
    FROM placed_line ANTI JOIN stored_feed_line USING (src_seq)
    WHERE matches = 1 AND line_number IS NOT NULL AND src_seq = first_seq
),
line_problem AS (
    SELECT src_seq, column_name, problem FROM row_problem SEMI JOIN sent_line USING (src_seq)
    UNION ALL SELECT src_seq, 'order_ref', if(matches = 0, 'unknown', 'ambiguous') FROM placed_line WHERE matches <> 1
    UNION ALL SELECT src_seq, 'line_number', 'invalid' FROM placed_line WHERE line_number IS NULL
),
failure AS (
    SELECT 0 AS stages_done, 'Supplier ' || arg_min(coalesce(name, ''), src_seq)[:50] AS place
    FROM typed_feed SEMI JOIN supplier_problem USING (src_seq)
    UNION ALL SELECT 1, 'Order with reference ' || min(order_ref)[:50]
    FROM typed_feed SEMI JOIN order_problem USING (src_seq)
    UNION ALL SELECT 2, 'Invoice associated to Order with reference ' || min(coalesce(parent_ref, ''))[:50]
    FROM typed_feed SEMI JOIN line_problem USING (src_seq)
),
outcome AS MATERIALIZED (
    SELECT coalesce(min(stages_done), 3) AS stages_done,
        coalesce('Migration Failed, Error occurred at ' || arg_min(place, stages_done),
            'Migration Succeeded') AS message
    FROM failure WHERE place IS NOT NULL
),
loaded_supplier AS (
    FROM merged_supplier WHERE (SELECT stages_done >= 1 FROM outcome)
    UNION ALL FROM old_supplier WHERE (SELECT stages_done < 1 FROM outcome)
),
loaded_order AS (
    FROM merged_order WHERE (SELECT stages_done >= 2 FROM outcome)
    UNION ALL FROM old_order WHERE (SELECT stages_done < 2 FROM outcome)
),
added_line AS (FROM sent_line WHERE (SELECT stages_done = 3 FROM outcome)),
loaded_line AS (
    FROM old_line
    UNION ALL SELECT (SELECT lines FROM id_floor) + step, order_id, order_description, line_number, order_status, amount
    FROM added_line
),
loaded_invoice AS (
    FROM old_invoice
    UNION ALL SELECT (SELECT invoices FROM id_floor) + step, invoice_reference, invoiced_on, invoice_status,
        invoice_hold_reason
    FROM added_line WHERE kind = 'invoiced'
),
loaded_invoice_line AS (
    FROM old_invoice_line
    UNION ALL SELECT (SELECT invoice_lines FROM id_floor) + step, (SELECT invoices FROM id_floor) + step, billed,
        invoice_description, (SELECT lines FROM id_floor) + step
    FROM added_line WHERE kind = 'invoiced'
),
control_total(table_name, stage_no, rows_before, amount_before, rows_after, amount_after) AS (
    SELECT 'po_order', 2, (SELECT count(*) FROM old_order), (SELECT sum(order_total_amount) FROM old_order),
        count(*), sum(order_total_amount) FROM loaded_order
    UNION ALL SELECT 'po_supplier', 1, (SELECT count(*) FROM old_supplier), NULL, count(*), NULL FROM loaded_supplier
    UNION ALL SELECT 'po_line', 3, (SELECT count(*) FROM old_line), (SELECT sum(order_line_amount) FROM old_line),
        count(*), sum(order_line_amount) FROM loaded_line
    UNION ALL SELECT 'po_invoice', 3, (SELECT count(*) FROM old_invoice), NULL, count(*), NULL FROM loaded_invoice
    UNION ALL SELECT 'po_invoice_line', 3, (SELECT count(*) FROM old_invoice_line),
        (SELECT sum(invoice_amount) FROM old_invoice_line),
        count(*), sum(invoice_amount) FROM loaded_invoice_line
)
