-- include reports/sql/title_case.sql
,
summary_row AS (
    SELECT try_cast(regexp_extract(order_ref[3:], '^\d{1,18}$') AS BIGINT) AS order_number,
        upper(strftime(order_date, '%b-%Y')) AS order_period,
        supplier_name,
        if(abs(order_total_amount) >= 1e8, repeat('#', 14),
            lpad(format('{:,.2f}', order_total_amount), 14, ' ')) AS order_total_amount,
        status AS order_status,
        invoice_reference,
        if(abs(invoice_amount) >= 1e8, repeat('#', 14),
            lpad(format('{:,.2f}', invoice_amount), 14, ' ')) AS invoice_total_amount,
        invoice_status,
        CASE WHEN invoice_status IS NULL THEN 'To verify' WHEN invoice_status = 'Pending' THEN 'To follow up'
            ELSE 'OK' END AS action,
        order_date, order_line_id, invoice_line_id
    FROM po_line JOIN po_order USING (order_id) JOIN titled_supplier USING (supplier_id)
    LEFT JOIN po_invoice_line USING (order_line_id) LEFT JOIN po_invoice USING (invoice_id)
)
