WITH
-- include plans/sql/main_load.sql
SELECT name, name IN (SELECT name FROM po_supplier) AS known FROM sent_supplier
