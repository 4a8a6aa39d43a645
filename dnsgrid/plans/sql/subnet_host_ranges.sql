WITH h AS (
  SELECT host_id, address, netmask, CASE WHEN regexp_full_match(address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND TRY_CAST(split_part(address, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(address, '.', 2) AS BIGINT) <= 255 AND TRY_CAST(split_part(address, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(address, '.', 4) AS BIGINT) <= 255 THEN TRY_CAST(split_part(address, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(address, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(address, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(address, '.', 4) AS BIGINT) END AS a, CASE WHEN regexp_full_match(netmask, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND TRY_CAST(split_part(netmask, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(netmask, '.', 2) AS BIGINT) <= 255 AND TRY_CAST(split_part(netmask, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(netmask, '.', 4) AS BIGINT) <= 255 THEN TRY_CAST(split_part(netmask, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(netmask, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(netmask, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(netmask, '.', 4) AS BIGINT) END AS m FROM resolver_hosts
),
n AS (
  SELECT *, ((a & m) + 1) % 4294967296 AS first_num,
         (((a & m) | (4294967295 - m)) + 4294967295) % 4294967296 AS last_num
  FROM h
)
SELECT host_id, address, netmask,
       CASE WHEN a IS NOT NULL AND m IS NOT NULL THEN concat_ws('.', (first_num >> 24) & 255, (first_num >> 16) & 255, (first_num >> 8) & 255, first_num & 255) END AS first_host,
       CASE WHEN a IS NOT NULL AND m IS NOT NULL THEN concat_ws('.', (last_num >> 24) & 255, (last_num >> 16) & 255, (last_num >> 8) & 255, last_num & 255) END AS last_host
FROM n
