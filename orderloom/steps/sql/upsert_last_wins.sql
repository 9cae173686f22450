WITH
-- include plans/sql/main_load.sql
SELECT * FROM merged_supplier
