WITH id_position AS (SELECT entry_seq AS src_seq FROM invoice_line_entry),
-- include plans/sql/id_offset.sql
SELECT entry_seq, invoice_line_id AS supplied_id, invoice_line_id IS NULL AS is_generated,
    coalesce(
        invoice_line_id,
        greatest(0, max(invoice_line_id) OVER (), (SELECT max(invoice_line_id) FROM po_invoice_line)) + step
    ) AS assigned_id
FROM invoice_line_entry JOIN id_offset ON src_seq = entry_seq
