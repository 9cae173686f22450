WITH
-- include reports/sql/summary_lines.sql
SELECT 1::BIGINT AS line_no,
    format('{:10} ¦ {:15} ¦ {:30} ¦ {:20} ¦ {:15} ¦ {:20} ¦ {:20} ¦ {:20} ¦ {:20}',
        'Order#', 'Order Period', 'Supplier Name', 'Order Total', 'Order Status',
        'Invoice Reference', 'Invoice Total', 'Invoice Status', 'Action') AS line_text
UNION ALL SELECT 2, repeat('-', 149)
UNION ALL
SELECT 2 + row_number() OVER (ORDER BY order_date DESC, order_number, order_line_id, invoice_line_id), line_text
FROM summary_line
