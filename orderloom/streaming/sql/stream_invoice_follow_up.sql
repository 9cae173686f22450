WITH
-- include plans/sql/main_feed.sql
, latest AS (
    FROM typed_feed WHERE kind = 'invoiced'
    QUALIFY row_number() OVER (
        PARTITION BY invoice_reference, parent_ref, line_number, order_description ORDER BY sent_at DESC NULLS LAST,
            src_seq DESC
    ) = 1
)
SELECT invoice_reference, count(*) AS billed_lines, count(*) FILTER (invoice_status = 'Pending') AS pending_lines,
    coalesce(sum(billed) FILTER (invoice_status = 'Pending'), 0)::DECIMAL(28, 2) AS pending_amount
FROM latest GROUP BY invoice_reference HAVING pending_lines > 0
