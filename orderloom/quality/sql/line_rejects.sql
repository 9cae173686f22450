WITH
-- include plans/sql/unchecked_load.sql
FROM line_problem
