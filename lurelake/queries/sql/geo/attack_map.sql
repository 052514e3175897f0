WITH placed AS (
    SELECT coalesce(g.country, 'Unknown') AS country, coalesce(g.city, 'Unknown') AS city,
           if(longitude IS NULL, NULL, latitude * 1000000)::BIGINT AS north,
           if(latitude IS NULL, NULL, longitude * 1000000)::BIGINT AS east,
           ip_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (is_success) AS successes
    FROM attackers
    JOIN attacker_geolocation g USING (src_ip)
    JOIN sessions USING (ip_id)
    LEFT JOIN auth_attempts USING (session_id)
    GROUP BY ALL
)
SELECT country, city, count(*) AS attacker_ips, sum(sessions)::BIGINT AS attack_count,
       sum(successes)::BIGINT AS successful_logins,
       (round(sum(north) / count(north)) / 1000000)::DECIMAL(10, 6) AS latitude,
       (round(sum(east) / count(east)) / 1000000)::DECIMAL(10, 6) AS longitude
FROM placed
GROUP BY country, city
