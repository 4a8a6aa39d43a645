WITH /*ranges*/, /*dwd*/,
counted AS (
  SELECT country, domain, count(*) AS cnt FROM dwd WHERE rcode = '3' OR upper(rcode) = 'NX' GROUP BY country, domain
),
ranked AS (SELECT *, rank() OVER (PARTITION BY country ORDER BY cnt DESC) AS rk FROM counted)
SELECT country, domain, cnt, rk FROM ranked WHERE rk <= 20
