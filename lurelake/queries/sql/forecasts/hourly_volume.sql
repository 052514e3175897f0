WITH series_attempts AS (
    SELECT 'all' AS series, event_time, TIMESTAMP '2025-03-28 23:00:00' AS now_hour
    FROM auth_attempts
)
SELECT hour_start, attack_volume FROM (${dense_series})
