-- uses: hourly_volume_by_country
SELECT country, hour(hour_start)::INTEGER AS hour_of_day, count(*) AS hours,
       sum(attack_volume) / count(*) AS mean_volume
FROM hourly_volume_by_country
GROUP BY ALL
