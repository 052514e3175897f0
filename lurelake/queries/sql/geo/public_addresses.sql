-- The special-purpose address blocks. The narrowest one around an address decides.
WITH network_texts AS (
         SELECT unnest(['0.0.0.0/0', '192.0.0.9/32', '192.0.0.10/32', '2000::/3', 'fec0::/10',
                        '2001:1::1/128', '2001:1::2/128', '2001:3::/32', '2001:4:112::/48',
                        '2001:20::/27']) AS network, true AS is_public
         UNION ALL
         SELECT unnest(['0.0.0.0/8', '10.0.0.0/8', '127.0.0.0/8', '169.254.0.0/16', '172.16.0.0/12',
                        '192.0.0.0/24', '192.0.2.0/24', '192.168.0.0/16', '198.18.0.0/15',
                        '198.51.100.0/24', '203.0.113.0/24', '224.0.0.0/3', '2001::/23',
                        '2001:db8::/32', '2002::/16']), false
     ),
     address_texts AS (SELECT src_ip AS address FROM attackers),
     verdicts AS (
         SELECT address, arg_max(is_public, prefix_length) AS is_public
         FROM (${containing_networks})
         GROUP BY address
     )
SELECT ip_id, src_ip, ip_version, coalesce(is_public, false) AS is_public
FROM attackers
LEFT JOIN (${address_values}) parsed ON parsed.address = src_ip
LEFT JOIN verdicts ON verdicts.address = src_ip
