SELECT order_line_id, order_line_status, order_ref, status, name
FROM po_line JOIN po_order USING (order_id) JOIN po_supplier USING (supplier_id)
