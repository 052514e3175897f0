-- uses: hourly_volume_by_country
WITH dense AS (SELECT country AS series, * FROM hourly_volume_by_country)
SELECT series AS country, * EXCLUDE (series, last_hour) FROM (${dense_statistics})
