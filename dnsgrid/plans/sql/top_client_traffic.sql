WITH /*ranges*/, /*dwd*/,
top AS (
  SELECT client_ip FROM dns_ods GROUP BY client_ip
  ORDER BY count(*) DESC, client_ip ASC NULLS LAST LIMIT 10
)
SELECT * FROM dwd WHERE client_ip IN (SELECT client_ip FROM top)
