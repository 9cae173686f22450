WITH tied AS (
-- include reports/sql/second_highest_order.sql
)
SELECT 1::BIGINT AS line_no, format('{:10} ¦ {:.9} ¦ {:30} ¦ {:20} ¦ {:15} ¦ {}',
    'Order', 'Order Date', 'Supplier Name', 'Order Total', 'Order Status', 'Invoice References') AS line_text
UNION ALL SELECT 2, repeat('-', 149)
UNION ALL (
    SELECT 3, regexp_replace(concat_ws(' ¦ ', lpad(concat(order_number), 10, ' '), order_date[:9],
        rpad(supplier_name, 30, ' '),
        lpad(order_total_amount, 20, ' '), rpad(order_status, 15, ' '), concat(invoice_references)), '[\r\n]', ' ',
            'g') AS shown
    FROM tied ORDER BY order_number NULLS LAST, shown LIMIT 1
)
