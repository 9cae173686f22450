WITH
-- include plans/sql/quarantine_load.sql
SELECT o.order_ref, is_new, s.name AS supplier_name, s.email_address, o.total AS order_total_amount,
    count(l.src_seq) AS lines_added,
    count(l.invoice_reference) AS invoices_added, coalesce(sum(l.amount), 0)::DECIMAL(28, 2) AS line_amount_added
FROM usable_order o LEFT JOIN merged_supplier s USING (supplier_id)
LEFT JOIN inserted_line l ON l.parent_ref = o.order_ref
GROUP BY ALL HAVING is_new OR lines_added > 0
