WITH unplaced AS (
         SELECT ip_id, src_ip FROM attackers WHERE coalesce(country, '') IN ('', 'Unknown')
     ),
     address_texts AS (SELECT src_ip AS address FROM unplaced)
SELECT ip_id, src_ip, network, country FROM unplaced JOIN (${address_countries}) USING (src_ip)
