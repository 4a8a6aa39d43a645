WITH /*ranges*/, /*dwd*/
SELECT country, province, city, operator, count(*) AS cnt FROM dwd
GROUP BY country, province, city, operator
ORDER BY cnt DESC, country ASC NULLS LAST, province ASC NULLS LAST, city ASC NULLS LAST, operator ASC NULLS LAST
LIMIT 20
