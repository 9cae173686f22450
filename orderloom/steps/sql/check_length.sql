WITH
-- include plans/sql/unchecked_load.sql
SELECT * FROM supplier_problem WHERE problem = 'too_long'
