WITH address_texts AS (SELECT src_ip AS address FROM attackers)
SELECT ip_id, src_ip, a.country AS attacker_country, g.country AS location_country,
       r.country AS range_country
FROM attackers a
JOIN (${address_countries}) r USING (src_ip)
LEFT JOIN attacker_geolocation g USING (src_ip)
WHERE list_unique(list_filter([a.country, g.country, r.country],
                              lambda name: lower(name) NOT IN ('', 'unknown'))) > 1
