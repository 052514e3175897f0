SELECT src_ip AS ip, country, NULL::DECIMAL(10, 6) AS latitude, NULL::DECIMAL(10, 6) AS longitude,
       count(*) AS attack_count
FROM attackers JOIN sessions USING (ip_id)
GROUP BY ip_id, src_ip, country
