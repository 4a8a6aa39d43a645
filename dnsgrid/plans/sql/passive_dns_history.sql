WITH /*json_records*/,
records AS (
  SELECT domain, target_ip, time FROM dns_ods UNION ALL SELECT domain, target_ip, time FROM json_ods
),
timed AS (
  SELECT lower(domain) AS domain, target_ip,
         CASE WHEN regexp_full_match(time, '[0-9]{14}') THEN try_strptime(time, '%Y%m%d%H%M%S') END AS seen
  FROM records WHERE domain <> '' AND length(target_ip) >= 7
)
SELECT domain, target_ip, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS cnt
FROM timed WHERE seen IS NOT NULL GROUP BY domain, target_ip
