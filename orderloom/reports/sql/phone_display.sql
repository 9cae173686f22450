phone AS (
    SELECT stored, coalesce(nullif(ltrim(stored, '0'), ''), '0') AS digits,
        CASE
            WHEN length(digits) > 8 THEN repeat('#', 10)
            WHEN length(digits) > 4 THEN lpad(digits[:-5] || '-' || digits[-4:], 10, ' ')
            ELSE lpad(digits, 10, ' ')
        END AS shown
    FROM (SELECT contact_number_1 AS stored FROM po_supplier UNION SELECT contact_number_2 FROM po_supplier)
    WHERE regexp_full_match(stored, '\d+')
)
