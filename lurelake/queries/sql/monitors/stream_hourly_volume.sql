-- uses: build_auth_attempts
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS attack_volume,
       count(*) FILTER (is_success) AS successes
FROM build_auth_attempts
GROUP BY hour_start
