WITH flat_order AS (
    SELECT order_id, order_ref, order_date::VARCHAR AS order_date, name AS supplier_name,
        contact_person AS supp_contact_name,
        address AS supp_address, concat_ws(', ', contact_number_1, contact_number_2) AS supp_contact_number,
            email_address AS supp_email,
        regexp_replace(order_total_amount::VARCHAR, '\.00$', '') AS order_total_amount, order_description,
            status AS order_status
    FROM po_order JOIN po_supplier USING (supplier_id)
)
SELECT * EXCLUDE (order_id) FROM flat_order
UNION ALL BY NAME
SELECT order_ref || '-' || order_line_number AS order_ref, order_date, supplier_name, supp_contact_name, supp_address,
    supp_contact_number, supp_email, order_line_description AS order_description, order_line_status AS order_status,
    regexp_replace(order_line_amount::VARCHAR, '\.00$', '') AS order_line_amount, invoice_reference,
    invoice_date::VARCHAR AS invoice_date, invoice_status, invoice_hold_reason,
    regexp_replace(invoice_amount::VARCHAR, '\.00$', '') AS invoice_amount, invoice_description
FROM flat_order JOIN po_line USING (order_id) LEFT JOIN po_invoice_line USING (order_line_id)
LEFT JOIN po_invoice USING (invoice_id)
