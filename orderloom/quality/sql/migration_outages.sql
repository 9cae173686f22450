WITH run AS (
    SELECT *, message = 'Migration Succeeded' AS succeeded,
        row_number() OVER (ORDER BY migration_timestamp, m_log_id) AS place
    FROM migration_log WHERE message = 'Migration Succeeded' OR starts_with(message, 'Migration Failed')
),
streak AS (
    SELECT min(place) AS first_place, count(*) AS failure_count
    FROM (SELECT place, place - row_number() OVER (ORDER BY place) AS island FROM run WHERE NOT succeeded)
    GROUP BY island
)
SELECT f.m_log_id AS first_log_id, f.migration_timestamp AS started_at, f.message AS first_message, failure_count,
    s.migration_timestamp AS recovered_at, (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS outage_seconds
FROM streak JOIN run f ON f.place = first_place LEFT JOIN run s ON s.place = first_place + failure_count
