-- Gap-free hourly series from the table series_attempts(series, event_time, now_hour).
WITH counts AS (
    SELECT series, now_hour, date_trunc('hour', event_time) AS hour_start, count(*) AS attempts
    FROM series_attempts
    GROUP BY ALL
), calendar AS (
    SELECT series,
           unnest(generate_series(min(hour_start), greatest(max(hour_start), max(now_hour)),
                                  INTERVAL 1 HOUR)) AS hour_start
    FROM counts
    GROUP BY series
)
SELECT series, hour_start, coalesce(attempts, 0) AS attack_volume
FROM calendar LEFT JOIN counts USING (series, hour_start)
