WITH
-- include plans/sql/main_load.sql
,
-- include plans/sql/good_rows_load.sql
SELECT order_ref, src_seq, name, ordered_on AS order_date, total AS order_total_amount, order_description,
    order_status AS status
FROM inserted_order
