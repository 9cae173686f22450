SELECT e_log_id, error_message FROM error_log
UNION ALL
SELECT greatest(max(e_log_id), 0) + 1, 'Display Error => No data found for the second highest order' FROM error_log
