order_detail AS (
    SELECT order_id, order_ref, name, dense_rank() OVER (ORDER BY o.order_total_amount DESC) AS total_rank,
        rpad(monthname(order_date), 9, ' ') || strftime(order_date, ' %d, %Y') AS order_date,
        upper(name) AS supplier_name,
        if(abs(order_total_amount) >= 1e8, repeat('#', 14),
            lpad(format('{:,.2f}', order_total_amount), 14, ' ')) AS order_total_amount,
        status AS order_status
    FROM po_order o LEFT JOIN po_supplier USING (supplier_id)
),
order_invoice AS (
    SELECT order_id, invoice_reference
    FROM po_line LEFT JOIN po_invoice_line USING (order_line_id) LEFT JOIN po_invoice USING (invoice_id)
)
