WITH
-- include plans/sql/main_load.sql
, notice AS (
    SELECT invoice_id, arg_max({'status': invoice_status, 'reason': invoice_hold_reason}, src_seq) AS latest
    FROM typed_feed JOIN old_identity USING (parent_ref, line_number, order_description, amount, invoice_reference)
    WHERE strlen(invoice_status) <= 10 AND coalesce(strlen(invoice_hold_reason), 0) <= 100
    GROUP BY invoice_id
)
SELECT invoice_id, invoice_reference, invoice_date,
    if(latest IS NULL, i.invoice_status, latest.status) AS invoice_status,
    if(latest IS NULL, i.invoice_hold_reason, latest.reason) AS invoice_hold_reason,
    latest IS NOT NULL AND (latest.status <> i.invoice_status OR latest.reason IS DISTINCT FROM i.invoice_hold_reason)
        AS changed
FROM po_invoice i LEFT JOIN notice USING (invoice_id)
