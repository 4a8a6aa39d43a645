WITH /*json_records*/,
dns_ods AS (
  SELECT client_ip, domain, time, target_ip, rcode, query_type, authority_record, add_msg, dns_ip, year, month, day FROM main.dns_ods
  UNION ALL
  SELECT client_ip, domain, time, target_ip, rcode, query_type, authority_record, add_msg, dns_ip, year, month, day FROM json_ods
),
/*ranges*/, /*dwd*/,
items AS (
  SELECT year, month, day, 'clients' AS report, 10 AS n, [client_ip] AS item FROM dwd
  UNION ALL SELECT year, month, day, 'domains', 20, [domain] FROM dwd WHERE country = '中国'
  UNION ALL SELECT year, month, day, 'locations', 20, [country, province, city, operator] FROM dwd
  UNION ALL SELECT year, month, day, 'target_regions', 40, [t_country, t_province] FROM dwd_full
),
counted AS (
  SELECT year, month, day, report, n, item, count(*) AS cnt FROM items GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month, day, report ORDER BY cnt DESC,
                               item[1] NULLS LAST, item[2] NULLS LAST, item[3] NULLS LAST, item[4] NULLS LAST) AS rk
  FROM counted
)
SELECT year, month, day, report, rk, item, cnt FROM ranked WHERE rk <= n
