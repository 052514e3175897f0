-- Every origin gets its own copy of its country's series up to it.
-- uses: hourly_volume_by_country
WITH origins AS (
         SELECT country, hour_start AS origin,
                row_number() OVER (ORDER BY country, hour_start) AS series
         FROM hourly_volume_by_country
     ),
     dense AS (
         SELECT series, hour_start, attack_volume
         FROM origins JOIN hourly_volume_by_country USING (country)
         WHERE hour_start <= origin
     )
SELECT country, hour_start, attack_volume AS actual_volume, predicted_volume, confidence_upper
FROM (SELECT *, hour_target AS hour_start FROM (${dense_forecast}) WHERE horizon_hours = 1)
JOIN origins USING (series)
JOIN hourly_volume_by_country USING (country, hour_start)
WHERE attack_volume > confidence_upper
