-- The country of each address in the log.
-- uses: log_sightings
WITH address_texts AS (SELECT src_ip AS address FROM log_sightings)
SELECT src_ip, country FROM (${address_countries})
