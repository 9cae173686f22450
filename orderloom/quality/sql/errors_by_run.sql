SELECT e_log_id, error_message, m_log_id, message AS run_message,
    (epoch_us(error_timestamp) - epoch_us(migration_timestamp)) // 1000000 AS seconds_after
FROM error_log LEFT JOIN migration_log ON migration_timestamp BETWEEN error_timestamp - INTERVAL 1 HOUR
    AND error_timestamp
QUALIFY row_number() OVER (PARTITION BY e_log_id ORDER BY migration_timestamp DESC, m_log_id DESC) = 1
