WITH contact AS (
    SELECT * REPLACE (if(total_orders > 99999, '#####', total_orders::VARCHAR) AS total_orders) FROM (
-- include reports/sql/supplier_order_info.sql
    )
)
SELECT 1::BIGINT AS line_no, format('{:30} | {:25} | {:15} | {:15} | {:5} | {:20}',
    'Supplier Name', 'Supplier Contact', 'Contact No. 1', 'Contact No. 2', 'Total', 'Order Total Amount') AS line_text
UNION ALL SELECT 2, repeat('-', 149)
UNION ALL
SELECT 2 + row_number() OVER (ORDER BY supplier_name, supplier_contact_name, supplier_contact_no_1 NULLS FIRST,
        supplier_contact_no_2 NULLS FIRST, total_orders, order_total_amount),
    regexp_replace(concat_ws(' | ', rpad(supplier_name, 30, ' '), rpad(supplier_contact_name, 25, ' '),
        format('{:>15} | {:>15} | {:>5} | {:>20}', coalesce(supplier_contact_no_1, '-'),
            coalesce(supplier_contact_no_2, '-'),
            total_orders, order_total_amount)), '[\r\n]', ' ', 'g')
FROM contact
