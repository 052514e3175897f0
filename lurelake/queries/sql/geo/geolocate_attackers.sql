-- uses: geo_candidates clean_geo_responses
WITH answers AS (SELECT * FROM clean_geo_responses SEMI JOIN geo_candidates USING (src_ip)),
     changed AS (FROM answers EXCEPT SELECT * EXCLUDE (updated_at) FROM attacker_geolocation),
     locations AS (
         FROM attacker_geolocation ANTI JOIN changed USING (src_ip)
         UNION ALL
         SELECT *, TIMESTAMP '2025-03-28 23:50:00' FROM changed
     ),
     owners AS (SELECT DISTINCT ON (src_ip) * FROM attackers ORDER BY src_ip, ip_id)
SELECT locations.*,
       coalesce(answers.country, owners.country) AS attacker_country,
       coalesce(answers.isp, owners.isp) AS attacker_isp
FROM locations
LEFT JOIN owners USING (src_ip)
LEFT JOIN answers
       ON answers.src_ip = owners.src_ip AND coalesce(owners.country, '') IN ('', 'Unknown')
