SELECT column_name, regexp_replace(regexp_replace(entry, '[A-Za-z]', 'A', 'g'), '\d', '9', 'g') AS shape,
    count(*) AS value_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share, min(entry) AS example
FROM po_feed UNPIVOT (
    entry FOR column_name IN (order_ref, order_date, invoice_date, order_total_amount, order_line_amount,
        invoice_amount, supp_contact_number)
)
WHERE entry <> ''
GROUP BY column_name, shape
