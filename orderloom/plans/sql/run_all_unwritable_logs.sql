WITH
-- include plans/sql/main_load.sql
SELECT *, (SELECT message FROM outcome) AS message
FROM (
    SELECT table_name AS output_name, rows_after AS row_count, amount_after::DECIMAL(28, 2) AS amount FROM control_total
    UNION ALL SELECT 'migration_log', count(*), NULL FROM migration_log
    UNION ALL SELECT 'error_log', count(*), NULL FROM error_log
    UNION ALL SELECT report, count(*), NULL FROM (
-- include plans/sql/run_all.sql
    ) GROUP BY report
)
