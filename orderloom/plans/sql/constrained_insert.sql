WITH id_position AS (SELECT entry_seq AS src_seq FROM invoice_line_entry),
-- include plans/sql/id_offset.sql
,
widest_gap AS (
    SELECT id AS id_floor
    FROM (SELECT 0 AS id UNION SELECT invoice_line_id FROM invoice_line_entry
        UNION SELECT invoice_line_id FROM po_invoice_line)
    WHERE id >= 0
    ORDER BY coalesce(lead(id) OVER (ORDER BY id) - 1, 9223372036854775807) - id DESC, id
    LIMIT 1
),
assigned AS (
    SELECT entry_seq, coalesce(invoice_line_id, (FROM widest_gap) + step) AS assigned_id
    FROM invoice_line_entry JOIN id_offset ON src_seq = entry_seq
),
screened AS (
    SELECT entry_seq, invoice_line_id,
        CASE
            WHEN invoice_id IS NULL OR invoice_amount IS NULL OR order_line_id IS NULL THEN 'missing'
            WHEN strlen(invoice_description) > 200 THEN 'too_long'
            WHEN invoice_id NOT IN (SELECT invoice_id FROM po_invoice) OR order_line_id NOT IN (SELECT order_line_id
                FROM po_line) THEN 'orphan'
        END AS problem
    FROM invoice_line_entry
),
judged AS (
    SELECT entry_seq,
        CASE
            WHEN problem IS NOT NULL THEN problem
            WHEN invoice_line_id IN (SELECT invoice_line_id FROM po_invoice_line) THEN 'duplicate_id'
            WHEN invoice_line_id IS NOT NULL AND entry_seq > min(entry_seq) OVER (PARTITION BY invoice_line_id,
                problem) THEN 'duplicate_id'
            ELSE 'inserted'
        END AS outcome
    FROM screened
)
SELECT entry_seq, outcome, if(outcome = 'inserted', assigned_id, NULL) AS final_id
FROM judged JOIN assigned USING (entry_seq)
