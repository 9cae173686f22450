WITH after_branch AS MATERIALIZED (
WITH
-- include plans/sql/quarantine_load.sql
,
-- include plans/sql/good_rows_tables.sql
FROM kept_row
),
after_both AS MATERIALIZED (
WITH
old_supplier AS (
    SELECT supplier_id, name, address, contact_number_1, contact_number_2, contact_person, email_address
    FROM after_branch WHERE part = 'supplier'
),
old_order AS (
    SELECT order_id, order_ref, order_date, order_total_amount, order_description, status, supplier_id
    FROM after_branch WHERE part = 'order'
),
old_line AS (
    SELECT order_line_id, order_id, order_line_description, order_line_number, order_line_status, order_line_amount
    FROM after_branch WHERE part = 'line'
),
old_invoice AS (
    SELECT invoice_id, invoice_reference, invoice_date, invoice_status, invoice_hold_reason
    FROM after_branch WHERE part = 'invoice'
),
old_invoice_line AS (
    SELECT invoice_line_id, invoice_id, invoice_amount, invoice_description, order_line_id
    FROM after_branch WHERE part = 'invoice_line'
),
-- include plans/sql/main_feed.sql
,
-- include plans/sql/strict_load.sql
,
-- include plans/sql/good_rows_load.sql
,
-- include plans/sql/good_rows_tables.sql
FROM kept_row
),
without_branch AS MATERIALIZED (
WITH
-- include plans/sql/main_load.sql
,
-- include plans/sql/good_rows_load.sql
,
-- include plans/sql/good_rows_tables.sql
FROM kept_row
),
phase_row AS MATERIALIZED (
    SELECT 'loaded' AS phase, * FROM after_both UNION ALL SELECT 'backed_out', * FROM without_branch
),
phase_order AS (SELECT phase, supplier_id, order_id, order_total_amount AS amount FROM phase_row WHERE part = 'order'),
phase_line AS (
    SELECT phase, o.supplier_id, order_line_id, order_line_amount AS amount
    FROM phase_row JOIN phase_order o USING (phase, order_id) WHERE part = 'line'
),
phase_bill AS (
    SELECT phase, l.supplier_id, invoice_amount AS amount
    FROM phase_row JOIN phase_line l USING (phase, order_line_id) WHERE part = 'invoice_line'
)
SELECT phase, if(supplier_id IN (SELECT supplier_id FROM po_supplier), supplier_id, NULL) AS stored_id,
    name, address, contact_number_1, contact_number_2, contact_person, email_address,
    coalesce(o.n, 0) AS order_count, coalesce(o.total, 0)::DECIMAL(28, 2) AS order_total,
    coalesce(l.n, 0) AS line_count, coalesce(l.total, 0)::DECIMAL(28, 2) AS line_total,
    coalesce(i.n, 0) AS invoice_count, coalesce(i.total, 0)::DECIMAL(28, 2) AS invoice_total
FROM (FROM phase_row WHERE part = 'supplier')
LEFT JOIN (SELECT phase, supplier_id, count(*) AS n, sum(amount) AS total FROM phase_order GROUP BY ALL) o
    USING (phase, supplier_id)
LEFT JOIN (SELECT phase, supplier_id, count(*) AS n, sum(amount) AS total FROM phase_line GROUP BY ALL) l
    USING (phase, supplier_id)
LEFT JOIN (SELECT phase, supplier_id, count(*) AS n, sum(amount) AS total FROM phase_bill GROUP BY ALL) i
    USING (phase, supplier_id)
