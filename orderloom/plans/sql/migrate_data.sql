WITH
-- include plans/sql/main_load.sql
SELECT *, (SELECT message FROM outcome) AS message
FROM (
    SELECT table_name, rows_before, rows_after, amount_after::DECIMAL(28, 2) AS amount_after FROM control_total
    UNION ALL SELECT 'migration_log', count(*), count(*) + 1, NULL FROM migration_log
)
