WITH listed AS (
  SELECT DISTINCT regexp_replace(address, '^\s+|\s+$', '', 'g') AS address FROM watchlist WHERE kind = 'client'
),
counted AS (
  SELECT client_ip, lower(domain) AS domain, count(*) AS cnt FROM dns_ods
  WHERE client_ip IN (SELECT address FROM listed) GROUP BY client_ip, lower(domain)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_ip ORDER BY cnt DESC, domain ASC NULLS LAST) AS rn
  FROM counted
)
SELECT client_ip, list(struct_pack(domain, cnt) ORDER BY rn) AS domains
FROM ranked WHERE rn <= 10 GROUP BY client_ip
