WITH
-- include plans/sql/main_load.sql
SELECT 1 AS run_no, table_name, rows_after - rows_before AS rows_added,
    if(table_name = 'po_supplier', (SELECT count(*) FROM (FROM old_supplier EXCEPT FROM loaded_supplier)),
        0) AS rows_changed,
    rows_after
FROM control_total
UNION ALL SELECT 2, table_name, 0, 0, rows_after FROM control_total
UNION ALL SELECT 1, 'migration_log', 1, 0, count(*) + 1 FROM migration_log
UNION ALL SELECT 2, 'migration_log', 1, 0, count(*) + 2 FROM migration_log
