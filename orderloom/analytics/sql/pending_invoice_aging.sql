WITH
-- include analytics/sql/billed_orders.sql
, pending AS (
    SELECT *, DATE '2022-09-30' - invoice_date AS age, nullif(invoice_hold_reason, '') AS reason,
        CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE 'over 90' END AS age_band
    FROM billed WHERE invoice_status = 'Pending'
)
SELECT supplier_id, age_band, count(DISTINCT invoice_reference) AS invoice_count,
    sum(invoice_amount)::DECIMAL(28, 2) AS pending_amount,
    sum(if(reason IS NULL, 0, invoice_amount))::DECIMAL(28, 2) AS held_amount,
        first(reason ORDER BY uses DESC, reason) AS top_hold_reason
FROM (SELECT *, count(reason) OVER (PARTITION BY supplier_id, age_band, reason) AS uses FROM pending)
GROUP BY ALL
