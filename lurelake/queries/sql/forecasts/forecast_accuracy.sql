-- uses: hourly_volume
WITH checked AS (
    SELECT p.*, coalesce(attack_volume, 0) AS actual
    FROM predictions p LEFT JOIN hourly_volume ON hour_start = date_trunc('hour', hour_target)
    WHERE model_name IS NOT NULL AND horizon_hours IS NOT NULL
      AND hour_target < TIMESTAMP '2025-03-28 23:00:00'
)
SELECT model_name, horizon_hours, count(*) AS forecasts,
       sum(abs(predicted_volume - actual)) / count(*) AS mean_abs_error,
       sum(predicted_volume - actual) / count(*) AS bias,
       avg((actual BETWEEN confidence_lower AND confidence_upper)::DOUBLE)
           FILTER (confidence_lower IS NOT NULL AND confidence_upper IS NOT NULL) AS coverage
FROM checked
GROUP BY model_name, horizon_hours
