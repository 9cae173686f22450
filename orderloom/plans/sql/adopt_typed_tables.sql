WITH offers(offer) AS (VALUES ('stored'), ('keyed')),
names(table_name) AS (VALUES ('po_supplier'), ('po_order'), ('po_line'), ('po_invoice'), ('po_invoice_line')),
parent_row(table_name, id, required, excess, is_orphan) AS (
    SELECT 'po_supplier', supplier_id, [name, address, contact_number_1, contact_person, email_address],
        greatest(strlen(name) - 200, strlen(address) - 500, strlen(contact_number_1) - 200,
            strlen(contact_number_2) - 200, strlen(contact_person) - 50, strlen(email_address) - 100), false
    FROM po_supplier
    UNION ALL SELECT 'po_order', order_id,
        [order_ref, order_date::VARCHAR, order_total_amount::VARCHAR, order_description, status, supplier_id::VARCHAR],
        greatest(strlen(order_ref) - 12, strlen(order_description) - 250, strlen(status) - 50),
        supplier_id NOT IN (SELECT supplier_id FROM po_supplier)
    FROM po_order
    UNION ALL SELECT 'po_line', order_line_id,
        [order_id::VARCHAR, order_line_description, order_line_number::VARCHAR, order_line_status,
            order_line_amount::VARCHAR],
        greatest(strlen(order_line_description) - 200, strlen(order_line_status) - 10),
        order_id NOT IN (SELECT order_id FROM po_order)
    FROM po_line
    UNION ALL SELECT 'po_invoice', invoice_id, [invoice_reference, invoice_date::VARCHAR, invoice_status],
        greatest(strlen(invoice_reference) - 20, strlen(invoice_status) - 10, strlen(invoice_hold_reason) - 100), false
    FROM po_invoice
),
offered_row AS (
    FROM offers, parent_row
    UNION ALL SELECT offer, 'po_invoice_line', invoice_line_id,
        [invoice_id::VARCHAR, invoice_amount::VARCHAR, order_line_id::VARCHAR], strlen(invoice_description) - 200,
        invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM po_invoice)
            OR order_line_id IS NOT NULL AND order_line_id NOT IN (SELECT order_line_id FROM po_line)
    FROM (FROM offers, po_invoice_line UNION ALL BY NAME SELECT 'keyed' AS offer, * FROM invoice_line_entry)
),
counted AS (
    SELECT offer, table_name, count(required) AS rows_offered,
        count(*) FILTER (len([x FOR x IN required IF x <> '']) < len(required)) AS missing_rows,
        count(*) FILTER (excess > 0) AS too_long_rows, count(*) FILTER (copies > 1) AS duplicate_rows,
        count(*) FILTER (is_orphan) AS orphan_rows
    FROM (FROM offers, names)
    LEFT JOIN (SELECT *, count(id) OVER (PARTITION BY offer, table_name, id) AS copies FROM offered_row)
        USING (offer, table_name)
    GROUP BY ALL
),
decided AS (
    SELECT *, sum(missing_rows + too_long_rows + duplicate_rows + orphan_rows) OVER (PARTITION BY offer) = 0 AS adopted
    FROM counted
)
SELECT *, if(adopted, rows_offered, 0) AS rows_stored FROM decided
