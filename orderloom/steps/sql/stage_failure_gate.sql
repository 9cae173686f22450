WITH
-- include plans/sql/unchecked_load.sql
SELECT count(*) = 0 AS passes, count(*) AS bad_row_count, arg_min(coalesce(name, ''), src_seq) AS first_bad_name
FROM header SEMI JOIN supplier_problem USING (src_seq)
