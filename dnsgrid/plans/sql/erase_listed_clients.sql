WITH /*ranges*/, /*dwd*/,
listed AS (
  SELECT DISTINCT regexp_replace(address, '^\s+|\s+$', '', 'g') AS address FROM watchlist WHERE kind = 'client'
),
stored AS (
  SELECT 'raw' AS table_name, client_ip, year, month, day FROM dns_ods
  UNION ALL SELECT 'detail', client_ip, year, month, day FROM dns_ods
  UNION ALL SELECT 'full_detail', client_ip, year, month, day FROM dwd_full
),
marked AS (SELECT *, regexp_replace(client_ip, '^\s+|\s+$', '', 'g') IN (SELECT address FROM listed) AS hit FROM stored)
SELECT table_name, year, month, day, count(*) FILTER (hit) AS removed, count(*) FILTER (NOT hit) AS kept
FROM marked GROUP BY table_name, year, month, day HAVING count(*) FILTER (hit) > 0
