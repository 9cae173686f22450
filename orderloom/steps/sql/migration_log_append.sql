WITH
-- include plans/sql/unchecked_load.sql
SELECT m_log_id, message FROM migration_log
UNION ALL
SELECT (SELECT greatest(max(m_log_id), 0) + 1 FROM migration_log), message FROM outcome
