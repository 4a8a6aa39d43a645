WITH times AS (
  SELECT DISTINCT client_ip, lower(domain) AS domain,
         CASE WHEN regexp_full_match(time, '[0-9]{14}') THEN epoch(try_strptime(time, '%Y%m%d%H%M%S')) END AS second
  FROM dns_ods WHERE domain <> ''
),
gaps AS (
  SELECT *, CAST(second - lag(second) OVER (PARTITION BY client_ip, domain ORDER BY second) AS HUGEINT) AS gap
  FROM times WHERE second IS NOT NULL
),
summed AS (
  SELECT client_ip, domain, count(*) AS requests, sum(gap) AS span, count(gap) * sum(gap * gap) - sum(gap) * sum(gap) AS deviation
  FROM gaps GROUP BY client_ip, domain
)
SELECT client_ip, domain, requests, CAST(span AS DOUBLE) / (requests - 1) AS mean_gap,
       sqrt(CAST(deviation AS DOUBLE)) / CAST(span AS DOUBLE) AS spread
FROM summed WHERE requests >= 10
