-- Every origin gets its own copy of the series up to it.
-- uses: hourly_volume
WITH origins AS (SELECT hour_start AS series FROM hourly_volume ORDER BY hour_start OFFSET 23),
     dense AS (SELECT * FROM origins JOIN hourly_volume ON hour_start <= series)
SELECT series AS origin_hour, horizon_hours, predicted_volume, confidence_lower, confidence_upper,
       risk_level, attack_volume AS actual_volume,
       attack_volume BETWEEN confidence_lower AND confidence_upper AS covered
FROM (${dense_forecast}) JOIN hourly_volume ON hour_start = hour_target
