WITH RECURSIVE trait AS MATERIALIZED (
    FROM (
        SELECT supplier_id, unnest(['name', 'email', 'phone', 'phone']) AS kind,
            unnest([lower(trim(name, ' ')), lower(trim(email_address, ' ')), contact_number_1, contact_number_2])
                AS detail
        FROM po_supplier
    ) WHERE detail <> ''
),
reach(supplier_id, other_id) AS (
    SELECT supplier_id, supplier_id FROM po_supplier
    UNION
    SELECT r.supplier_id, b.supplier_id
    FROM reach r JOIN trait a ON a.supplier_id = r.other_id JOIN trait b USING (kind, detail)
)
SELECT supplier_id, min(other_id) AS group_id, count(*) AS group_size FROM reach GROUP BY supplier_id
