SELECT invoice_reference, count(DISTINCT invoice_id) AS invoice_rows,
    coalesce(sum(invoice_amount), 0)::DECIMAL(28, 2) AS invoice_total,
    min(invoice_date) AS first_date, max(invoice_date) AS last_date,
    string_agg(DISTINCT invoice_status, '|' ORDER BY invoice_status) AS statuses,
    string_agg(DISTINCT invoice_hold_reason,
        '|' ORDER BY invoice_hold_reason) FILTER (invoice_hold_reason <> '') AS hold_reasons,
    count(DISTINCT invoice_date) > 1 OR count(DISTINCT invoice_status) > 1 AS inconsistent
FROM po_invoice LEFT JOIN po_invoice_line USING (invoice_id)
GROUP BY invoice_reference
