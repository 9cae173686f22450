SELECT name, contact_person, contact_number_1, contact_number_2, count(*) AS total_orders
FROM po_order JOIN po_supplier USING (supplier_id)
WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31'
GROUP BY ALL
