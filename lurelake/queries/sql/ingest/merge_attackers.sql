-- uses: log_sightings log_countries
SELECT src_ip, a.ip_id AS stored_id,
       if(a.ip_id IS NULL, c.country, a.country) AS country,
       a.isp,
       if(a.ip_id IS NULL, -1, a.cluster_group) AS cluster_group,
       if(a.ip_id IS NULL, 0, a.risk_score)::DECIMAL(5, 2) AS risk_score,
       least(a.first_seen, s.first_seen) AS first_seen,
       greatest(a.last_seen, s.last_seen) AS last_seen
FROM attackers a
FULL JOIN (log_sightings s JOIN log_countries c USING (src_ip)) USING (src_ip)
