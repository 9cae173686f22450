WITH
-- include reports/sql/phone_display.sql
,
contact AS (
    SELECT name, contact_person, contact_number_1, contact_number_2, count(*) AS total_orders,
        sum(order_total_amount) AS total
    FROM po_order JOIN po_supplier USING (supplier_id)
    WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31'
    GROUP BY ALL
)
SELECT name AS supplier_name, contact_person AS supplier_contact_name, one.shown AS supplier_contact_no_1,
    two.shown AS supplier_contact_no_2, total_orders,
    if(abs(total) >= 1e8, repeat('#', 14), lpad(format('{:,.2f}', total), 14, ' ')) AS order_total_amount
FROM contact LEFT JOIN phone one ON one.stored = contact_number_1 LEFT JOIN phone two ON two.stored = contact_number_2
ORDER BY ALL NULLS FIRST
