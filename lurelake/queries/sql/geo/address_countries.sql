-- The narrowest range and the country of each address in the table address_texts.
WITH network_texts AS (SELECT * FROM ip_ranges),
     narrowest AS (
         SELECT * FROM (${containing_networks})
         QUALIFY row_number() OVER (PARTITION BY address ORDER BY prefix_length DESC, network) = 1
     )
SELECT DISTINCT address AS src_ip, network, coalesce(nullif(country, ''), 'Unknown') AS country
FROM address_texts LEFT JOIN narrowest USING (address)
