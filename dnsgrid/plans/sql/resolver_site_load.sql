WITH per_resolver AS (
  SELECT dns_ip, count(*) AS cnt, count(CASE WHEN rcode <> '0' THEN 1 END) AS errors
  FROM dns_ods GROUP BY dns_ip
),
sites AS (SELECT regexp_replace(address, '^\s+|\s+$', '', 'g') AS dns_ip, min(site) AS site FROM resolver_hosts GROUP BY regexp_replace(address, '^\s+|\s+$', '', 'g'))
SELECT s.site, p.dns_ip, p.cnt, p.errors FROM per_resolver p LEFT JOIN sites s ON p.dns_ip = s.dns_ip
