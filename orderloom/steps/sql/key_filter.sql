-- include steps/sql/inner_join.sql
WHERE status = 'Open' AND order_line_status = 'Cancelled'
