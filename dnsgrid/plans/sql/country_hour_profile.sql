WITH /*ranges*/, /*dwd*/
SELECT country, substring(time, 9, 2) AS h, count(*) AS cnt FROM dwd
GROUP BY country, h ORDER BY country ASC NULLS LAST, cnt DESC, h ASC NULLS LAST
