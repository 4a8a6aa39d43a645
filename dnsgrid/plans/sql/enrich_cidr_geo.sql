WITH /*ipv4_blocks*/,
addrs AS (
  SELECT client_ip, CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND TRY_CAST(split_part(client_ip, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(client_ip, '.', 2) AS BIGINT) <= 255 AND TRY_CAST(split_part(client_ip, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(client_ip, '.', 4) AS BIGINT) <= 255 THEN TRY_CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS a FROM (SELECT DISTINCT client_ip FROM dns_ods) d
),
quads AS (SELECT * FROM addrs WHERE a IS NOT NULL),
hits AS (
  SELECT q.client_ip, b.block_id, b.cidr, b.country, b.province, b.city, b.operator,
         row_number() OVER (PARTITION BY q.client_ip ORDER BY b.prefix DESC, b.block_id ASC) AS rn
  FROM quads q JOIN ipv4_blocks b ON q.a > b.start_num AND q.a < b.end_num
)
SELECT q.client_ip, h.block_id, h.cidr, h.country, h.province, h.city, h.operator
FROM quads q LEFT JOIN hits h ON q.client_ip = h.client_ip AND h.rn = 1
