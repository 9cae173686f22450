-- include reports/sql/summary_rows.sql
,
summary_line AS (
    -- A negative width means right-aligned.
    SELECT *, regexp_replace(array_to_string([
        if(cell[2] < 0, lpad(coalesce(cell[1], '-'), -cell[2], ' '), rpad(coalesce(cell[1], '-'), cell[2], ' '))
        FOR cell IN [
            (order_number::VARCHAR, -10), (order_period, 15), (supplier_name, 30), (order_total_amount, -20),
            (order_status, 15), (invoice_reference, 20), (invoice_total_amount, -20), (invoice_status, 20), (action, 20)
        ]
    ], ' | '), '[\r\n]', ' ', 'g') AS line_text
    FROM summary_row
)
