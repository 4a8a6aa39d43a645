WITH top AS (
  SELECT client_ip FROM dns_ods GROUP BY client_ip
  ORDER BY count(*) DESC, client_ip ASC NULLS LAST LIMIT 10
),
counted AS (
  SELECT client_ip, lower(domain) AS domain, count(*) AS cnt FROM dns_ods
  WHERE client_ip IN (SELECT client_ip FROM top) GROUP BY client_ip, lower(domain)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_ip ORDER BY cnt DESC, domain ASC NULLS LAST) AS cnt_rank
  FROM counted
)
SELECT client_ip, domain, cnt, cnt_rank FROM ranked WHERE cnt_rank <= 10
