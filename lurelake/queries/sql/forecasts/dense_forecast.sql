-- The baseline forecast of each series in the table dense(series, hour_start, attack_volume).
-- uses: dense_statistics
WITH targets AS (
    SELECT *, last_hour + to_hours(horizon_hours) AS hour_target
    FROM (SELECT *, unnest(range(1, 25))::INTEGER AS horizon_hours FROM dense_statistics)
), seasons AS (
    SELECT series, hour(hour_start) AS hour_of_day, avg(attack_volume) AS seasonal
    FROM dense
    GROUP BY ALL
), blends AS (
    SELECT t.*,
           greatest(0, 0.4 * recent + 0.25 * ewma + 0.25 * coalesce(seasonal, recent)
                       + 0.1 * overall_mean + trend / sqrt(horizon_hours)) AS expected_volume,
           round_even(expected_volume, 0)::BIGINT AS p,
           greatest(1, round_even(error_scale * (1 + 0.12 * sqrt(horizon_hours)), 0))::BIGINT
               AS spread
    FROM targets t
    LEFT JOIN seasons s ON s.series = t.series AND s.hour_of_day = hour(t.hour_target)
)
SELECT series, expected_volume, horizon_hours, hour_target, p AS predicted_volume,
       greatest(0, p - spread) AS confidence_lower, p + spread AS confidence_upper,
       CASE WHEN p >= 50 OR (recent > 0 AND p >= 2 * recent AND p >= 20) THEN 'High'
            WHEN p >= 20 OR (recent > 0 AND p >= 1.5 * recent AND p >= 5) THEN 'Medium'
            ELSE 'Low' END AS risk_level
FROM blends
