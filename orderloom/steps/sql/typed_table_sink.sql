WITH
-- include plans/sql/main_load.sql
SELECT table_name, rows_before AS row_count, amount_before::DECIMAL(28, 2) AS amount FROM control_total
