WITH
-- include reports/sql/title_case.sql
SELECT supplier_id, name, supplier_name AS shown FROM titled_supplier
