WITH
-- include plans/sql/main_load.sql
SELECT 'restarted' AS phase, table_name, rows_after AS row_count, amount_after::DECIMAL(28, 2) AS amount
FROM control_total
UNION ALL
SELECT 'stopped', table_name, if(stage_no < 3, rows_after, rows_before),
    if(stage_no < 3, amount_after, amount_before)::DECIMAL(28, 2)
FROM control_total
