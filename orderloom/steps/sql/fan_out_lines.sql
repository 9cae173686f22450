WITH
-- include plans/sql/main_load.sql
,
-- include plans/sql/good_rows_load.sql
, new_line AS (FROM inserted_line JOIN id_offset USING (src_seq))
SELECT src_seq, 'po_line' AS table_name, (SELECT lines FROM id_floor) + step AS row_id FROM new_line
UNION ALL
SELECT src_seq, 'po_invoice', (SELECT invoices FROM id_floor) + step FROM new_line WHERE kind = 'invoiced'
UNION ALL
SELECT src_seq, 'po_invoice_line', (SELECT invoice_lines FROM id_floor) + step FROM new_line WHERE kind = 'invoiced'
