WITH running AS (
    SELECT invoice_line_id, invoice_amount,
        (sum(invoice_amount) OVER (ORDER BY invoice_line_id))::DECIMAL(28, 2) AS running_total
    FROM po_invoice_line WHERE invoice_amount > 0
)
SELECT *, (floor(running_total)::HUGEINT // 500000 - floor(running_total - invoice_amount)::HUGEINT // 500000)::BIGINT
    AS hits
FROM running WHERE hits > 0
