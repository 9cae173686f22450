-- include plans/sql/unchecked_load.sql
,
-- include plans/sql/good_rows_load.sql
